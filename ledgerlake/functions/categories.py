"""Category expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake import schema as S

# One alternation, not a character class: the Viagem token has two code points.
TOKEN_PATTERN = "(" + "|".join(re.escape(t) for t in S.CATEGORY_TOKENS) + ") "


def category_clean(category: Column) -> Column:
    """Remove every known form token followed by exactly one space, anywhere in the
    text, in one pass. Unknown emoji, tokens without a space and NULL stay."""
    return F.regexp_replace(category, F.lit(TOKEN_PATTERN), F.lit(""))


def is_known_category(category: Column) -> Column:
    """Exact match against the stored values (case, spaces and Unicode form count)."""
    return F.coalesce(category.isin(S.CATEGORIES), F.lit(False))


def category_position(category: Column) -> Column:
    """0-based index in the category list; ``len(CATEGORIES)`` when unknown."""
    idx = F.array_position(F.array(*[F.lit(c) for c in S.CATEGORIES]), category)
    return F.when(idx > 0, idx - 1).otherwise(F.lit(len(S.CATEGORIES))).cast("int")
