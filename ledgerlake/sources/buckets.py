"""The ledger as a table bucketed by its keys.

A join on (ledger_id, id) reads such a table bucket by bucket: only the changes are
shuffled to the stored expenses, never the other way round. The id is part of the key,
so even a very large ledger spreads evenly over the buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerlake.operators.changes import KEY


def bucketed_ledger(ledger: DataFrame, table: str, folder: str, buckets: int | None = None) -> DataFrame:
    """The catalog table ``table``, written from ``ledger`` under ``folder`` unless it exists.

    One task reads one bucket, so choose ``buckets`` by the ledger's size (by default the
    session's number of shuffle partitions). The table enters the catalog only when all
    its files are written; files of a stopped attempt are never read.
    """
    spark = ledger.sparkSession
    if not spark.catalog.tableExists(table):
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        (ledger.repartition(buckets, *KEY).write.bucketBy(buckets, *KEY).sortBy(*KEY)
         .option("path", f"{folder}/{table}-{uuid.uuid4().hex}").saveAsTable(table))
    return spark.table(table)
