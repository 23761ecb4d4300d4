"""Expense lists stored in the order in which they are shown.

Every row keeps its position in its ledger, and files are cut along ledgers and
positions. A page is therefore a range of positions: its reader skips all files outside
that range, and within a file all but a few thousand rows. Page 500 costs as much as page 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.positions import ordered_positions
from ledgerlake.sources.versions import write_once

_LISTED = ["ledger_id", "id", "date", "name", "amount", "category", "is_paid"]
#: Parquet keeps the smallest and largest position of every so many rows.
_SKIPPABLE = {"parquet.page.row.count.limit": "2000"}


def store_pages(ledger: DataFrame, root: str, name: str) -> DataFrame:
    """Every expense without its receipt and notes, with its ``position`` in its ledger:
    newest first, those without a date last, ties by id. Written once under ``root``."""
    order = [F.col("date").desc_nulls_last(), F.col("id").asc()]
    placed = ordered_positions(ledger.select(*_LISTED), ["ledger_id"], order).select(*_LISTED, "position")
    shown = placed.repartitionByRange("ledger_id", "position").sortWithinPartitions("ledger_id", "position")
    return write_once(shown, root, name, **_SKIPPABLE)


def read_page(pages: DataFrame, ledger_id: int, page: int, page_size: int = 20) -> DataFrame:
    """One page of one ledger in order; pages count from 1, and one past the end is empty."""
    last = page * page_size
    return pages.where((F.col("ledger_id") == ledger_id)
                       & F.col("position").between(last - page_size + 1, last)).orderBy("position")


def first_pages(pages: DataFrame, page_size: int = 20) -> DataFrame:
    """What every household sees on opening its list."""
    return pages.where(F.col("position") <= page_size)
