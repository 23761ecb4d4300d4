"""1-based positions within a group, safe for a group that holds a large share of
all rows.

``row_number().over(Window.partitionBy(group))`` sends a whole group to one task;
a ledger with a third of all expenses would then be sorted by a single core. Here
the rows are range-partitioned on the full sort key (group first, then the order
columns), so one group spreads over many tasks, exactly like a global ``orderBy``.
Each task numbers its rows in order; a small table of per-task, per-group row
counts turns those local numbers into positions within the group.

The numbered rows are checkpointed (written once to the shared checkpoint
folder) before they are used twice. Two independent range shuffles would each
sample their own partition bounds, and the per-task numbers would no longer line
up; the checkpoint also cuts the lineage, so a lost executor never recomputes the
sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id: partition index above bit 33, row below


def ordered_positions(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                      name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``group`` by ``order``.

    ``order`` must make the order total (end it with a unique column), otherwise
    tied rows get an arbitrary but distinct position. Group columns must not be
    NULL. Runs one job at call time (the checkpoint).
    """
    spark = df.sparkSession
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # Without an explicit count adaptive execution may merge adjacent ranges,
    # which keeps them in order.
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    shared_dir(spark)
    tagged = (
        ranged.withColumn("_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_tag"), _ROW_BITS))
        .withColumn("_row", F.col("_tag").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    spans = tagged.groupBy("_part", *group).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = tagged.join(spans, on=["_part", *group], how="inner")
    return joined.withColumn(
        name, (F.col("_row") - F.col("_first") + F.col("_before") + F.lit(1))
    ).drop("_tag", "_part", "_row", "_first", "_n", "_before")
