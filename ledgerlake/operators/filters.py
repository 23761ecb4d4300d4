"""Period and category filters.

Periods are written as date ranges, which Spark pushes into the Parquet scan to skip
row groups; ``year(date) = y`` would not be pushed. Ledger versions are written in
folders by ``year`` and ``month``: where a table has those columns they are compared
too, so that only the period's folders are read.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema as S


def month_bounds(month: int, year: int) -> tuple[dt.date, dt.date]:
    """The month's first and last day."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1-12, got {month}")
    return dt.date(year, month, 1), dt.date(year, month, calendar.monthrange(year, month)[1])


def in_month(date: Column, month: int, year: int) -> Column:
    return date.between(*month_bounds(month, year))


def in_year(date: Column, year: int) -> Column:
    return date.between(dt.date(year, 1, 1), dt.date(year, 12, 31))


def _in_folders(ledger: DataFrame, **period: int) -> DataFrame:
    """Rows in the folders of a period, if the table has any."""
    for column, value in period.items():
        if column in ledger.columns:
            ledger = ledger.where(F.col(column) == value)
    return ledger


def filter_month(ledger: DataFrame, month: int, year: int) -> DataFrame:
    """Rows dated in one calendar month; NULL dates never are. Any year is valid."""
    return _in_folders(ledger, year=year, month=month).where(in_month(F.col("date"), month, year))


def filter_year(ledger: DataFrame, year: int) -> DataFrame:
    """Rows dated in one calendar year; NULL dates never are."""
    return _in_folders(ledger, year=year).where(in_year(F.col("date"), year))


def is_rent(category: Column) -> Column:
    return F.coalesce(category == F.lit(S.RENT), F.lit(False))


def exclude_rent(ledger: DataFrame) -> DataFrame:
    """Drop rows whose category is exactly ``Aluguel``; NULL categories stay."""
    return ledger.where(~is_rent(F.col("category")))


def nonrent_categorized(category: Column) -> Column:
    """A category that counts in the non-rent analyses: present and not rent."""
    return category.isNotNull() & (category != F.lit(S.RENT))
