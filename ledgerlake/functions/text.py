"""Money and percent text in Brazilian display style."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import date_label


def money_text(amount: Column) -> Column:
    """``R$ 1.234.567,89``: '.' between thousands groups, ',' before two decimals,
    a leading '-' for negative amounts; NULL for NULL.

    ``format_number`` gives ``1,234,567.89``; swapping the two separators gives the
    Brazilian form exactly, at any magnitude.
    """
    return F.concat(F.lit("R$ "), F.translate(F.format_number(amount, 2), ",.", ".,"))


def with_percent_text(df: DataFrame, name: str, total: Column, previous: Column) -> DataFrame:
    """Add ``name``: how much ``total`` differs from ``previous`` (both decimal(18,2)), as
    ``25.00%``.

    Rounded from the exact quotient, halves away from zero; '-' only when the rounded
    value is below zero. ``0.00%`` when there is no previous total or both are 0, NULL
    when only the previous one is 0. Each step is a column, so it is computed once.
    """
    now, old = (F.coalesce(x, F.lit(0)).cast("decimal(18,2)") for x in (total, previous))
    wide = "decimal(25,0)"
    steps = df.withColumns({"_now": (now * 100).cast("long"), "_old": (old * 100).cast("long")})
    steps = steps.withColumns({
        # Twice the change in hundredths of a percent, plus the divisor for rounding.
        "_up": F.abs(F.col("_now").cast(wide) - F.col("_old")).cast(wide) * F.lit(20000) + F.abs("_old"),
        "_twice": F.nullif(F.abs("_old").cast(wide) * 2, F.lit(0))})
    steps = steps.withColumn("_hundredths", ((F.col("_up") - F.col("_up") % F.col("_twice")) / F.col("_twice")).cast("decimal(28,0)"))
    steps = steps.withColumn("_digits", F.col("_hundredths").cast("string"))
    size, digits = F.col("_hundredths"), F.when(F.col("_hundredths") < 100, F.lpad("_digits", 3, "0")).otherwise(F.col("_digits"))
    sign = F.when((size > 0) & ((F.col("_now") < F.col("_old")) == (F.col("_old") > 0)), "-").otherwise("")
    text = F.concat(sign, F.regexp_replace(digits, "(..)$", ".$1%"))
    unchanged = (F.col("_old") == 0) & (F.col("_now") == 0)
    return (steps.withColumn(name, F.when(unchanged, "0.00%").otherwise(text))
            .drop("_now", "_old", "_up", "_twice", "_hundredths", "_digits"))


def expense_label(name: Column, amount: Column, date: Column, category: Column) -> Column:
    """``name - R$ 1.234,50 - 05/01/2024 (category)``; the category part only when
    the category is not NULL; NULL when name, amount or date is NULL."""
    base = F.concat(name, F.lit(" - "), money_text(amount), F.lit(" - "), date_label(date))
    return F.when(category.isNull(), base).otherwise(F.concat(base, F.lit(" ("), category, F.lit(")")))
