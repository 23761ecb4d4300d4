"""Repair stored expenses where the right value is certain."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.functions import category_clean
from ledgerlake.operators.households import OUTER_SPACE
from ledgerlake.sources.receipts import mime_for

REPAIRED_COLUMNS = ["category", "payment_date", "attachment_type"]


def known_category(label: Column) -> Column:
    """The known category that a label means, whatever its case, form tokens, outer white
    space and way of writing accents; NULL if it is none."""
    key = F.lower(F.regexp_replace(category_clean(label), OUTER_SPACE, ""))
    # Only the accented letters of known categories can be part of a match.
    for letter in sorted({letter for name in S.CATEGORIES for letter in name.lower() if not letter.isascii()}):
        key = F.replace(key, F.lit(unicodedata.normalize("NFD", letter)), F.lit(letter))
    spellings = F.create_map(*[F.lit(text) for name in S.CATEGORIES for text in (name.lower(), name)])
    return F.try_element_at(spellings, key)


def repair_ledger(ledger: DataFrame) -> DataFrame:
    """Every expense with repaired columns, and their names in ``repaired``.

    A category that means a known one gets its spelling; an unpaid expense has no payment
    date; a receipt without a type gets the one of its file name's ending. Everything else
    stays. Repairing a repaired ledger changes nothing.
    """
    ending = F.when(F.col("attachment_name").contains("."), F.lower(F.substring_index("attachment_name", ".", -1)))
    untyped = F.col("attachment_type").isNull() & (F.length("attachment_data") > 0)
    new = {"category": F.coalesce(known_category(F.col("category")), F.col("category")),
           "payment_date": F.when(F.coalesce("is_paid", F.lit(True)), F.col("payment_date")),
           "attachment_type": F.when(untyped, mime_for(ending)).otherwise(F.col("attachment_type"))}
    changed = F.array_compact(F.array(*[F.when(~new[name].eqNullSafe(F.col(name)), F.lit(name)) for name in REPAIRED_COLUMNS]))
    return ledger.select(*[new[name].alias(name) if name in new else F.col(name) for name in S.EXPENSE_COLUMNS],
                         changed.alias("repaired"))
