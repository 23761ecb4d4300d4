"""Replay insert batches onto the stored ledger, one committed version per batch.

Inserts only ever append, so version ``b`` is the stored ledger plus the rows
appended by batches up to ``b``. The appended rows of all pending batches are
written in one partitioned pass (``batch_id=<b>`` folders) instead of rewriting
the whole ledger once per batch; then each batch is committed by a record of its own,
in ascending order.

A stopped replay goes on after its last committed batch. A batch that arrives late
gets its own version in its place, without the submissions that a committed batch has
already added.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schema as S
from ledgerlake.operators import changes
from ledgerlake.operators.reports import money_sum
from ledgerlake.plans.changes import FIRST_DELIVERIES_SQL
from ledgerlake.session import warehouse_dir
from ledgerlake.sources.tables import read_table, table_state
from ledgerlake.sources.versions import COMMITS, commit_record

REPLAY_COMMIT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("accepted", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("amount", S.MONEY),          # of the accepted submissions
    T.StructField("deltas", T.StringType()),   # the delta folder this batch's rows went to
])
_DELTA = T.StructType(S.EXPENSE_FIELDS + [T.StructField("batch_id", T.LongType())])


def batch_outcomes(ledger: DataFrame, inserts: DataFrame, added: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(appended rows tagged with their first batch, per-batch accepted/rejected).

    A submission belongs to the first batch that delivers it; later deliveries
    add nothing, nor do submissions among the rows ``added`` by committed batches."""
    subs = (changes.submissions(inserts)
            .withColumn("error", changes.validation_error(F.col("name"), F.col("amount")))
            .withColumn("id", changes.expense_id(F.col("ledger_id"), F.col("request_id")))
            .join(added.select(*changes.KEY), changes.KEY, "left_anti"))
    valid = F.col("error").isNull()
    accepted = changes.as_ledger_rows(subs.where(valid), keep=("batch_id",))
    appended = accepted.join(changes.existing_keys(ledger, accepted), changes.KEY, "left_anti")
    per_batch = subs.groupBy("batch_id").agg(
        F.count_if(valid).alias("accepted"), F.count_if(~valid).alias("rejected"),
        money_sum(F.when(valid, F.col("amount"))).alias("amount"))
    every_batch = inserts.select("batch_id").distinct()
    return appended, every_batch.join(per_batch, "batch_id", "left").na.fill(0)


def _commits(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(REPLAY_COMMIT).json(f"{root}/{COMMITS}")
    except AnalysisException:
        return spark.createDataFrame([], REPLAY_COMMIT)


def _added_rows(spark: SparkSession, commits: DataFrame) -> DataFrame:
    """The rows that the given batches appended. A delta folder may also hold rows of
    batches that were never committed from it."""
    rows = spark.createDataFrame([], _DELTA)
    for folder, in commits.select("deltas").distinct().collect():  # one for each run
        own = commits.where(F.col("deltas") == folder).select("batch_id")
        rows = rows.unionByName(spark.read.schema(_DELTA).parquet(folder).join(own, "batch_id", "left_semi"))
    return rows


def replay_batches(ledger: DataFrame, inserts: DataFrame, root: str) -> DataFrame:
    """Commit one version per batch under ``root``; returns each batch's accepted and
    rejected submissions and the ledger's size and total after it.

    Batches that ``root`` has committed before are not applied again."""
    spark = ledger.sparkSession
    done = _commits(spark, root)
    appended, per_batch = batch_outcomes(ledger, inserts, _added_rows(spark, done))
    pending = per_batch.join(done.select("batch_id"), "batch_id", "left_anti").orderBy("batch_id").collect()
    if pending:  # one row for each batch
        deltas = f"{root}/deltas-{uuid.uuid4().hex}"
        (appended.join(done.select("batch_id"), "batch_id", "left_anti").select(*S.EXPENSE_COLUMNS, "batch_id")
         .hint("rebalance", "batch_id")
         .write.mode("errorifexists").partitionBy("batch_id").parquet(deltas))
        for batch in pending:
            commit_record(spark, f"{root}/{COMMITS}", f"b{batch['batch_id']:012d}",
                          batch.asDict() | {"amount": str(batch["amount"]), "deltas": deltas})
    stored = ledger.agg(F.count(F.lit(1)).alias("n"), money_sum().alias("amount")).first()
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _commits(spark, root).select(
        "batch_id", "accepted", "rejected",
        (F.sum("accepted").over(so_far) + stored["n"]).alias("rows_after"),
        (F.sum("amount").over(so_far) + F.lit(stored["amount"])).cast(S.MONEY).alias("amount_after"))


def read_replayed_version(spark: SparkSession, ledger: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The ledger as of ``batch_id``: the stored rows plus the rows appended by
    batches up to it."""
    commits = _commits(spark, root).where(F.col("batch_id") <= batch_id)
    if commits.where(F.col("batch_id") == batch_id).isEmpty():
        raise ValueError(f"batch {batch_id} has no committed version under {root}")
    return ledger.select(*S.EXPENSE_COLUMNS).unionByName(_added_rows(spark, commits).select(*S.EXPENSE_COLUMNS))


def ledger_batch_replay(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replay every insert batch onto the stored ledger, one committed version per
    batch; returns per batch the accepted and rejected submissions and the ledger's
    size and total after it.

    The versions are kept in a folder of ``warehouse`` that belongs to this stored
    ledger, so the next run with the same warehouse only applies new batches."""
    ledger = read_table(spark, base_dir, "expenses")
    inserts = read_table(spark, base_dir, "expense_inserts")
    folder = (warehouse or warehouse_dir(spark)).rstrip("/")
    return replay_batches(ledger, inserts, f"{folder}/replay-{table_state(spark, base_dir, 'expenses')}")


# ---- reference SQL (DuckDB, tables registered as views under their names) -----

BATCH_REPLAY_SQL = f"""
WITH s AS (
  SELECT *, NOT (name IS NULL OR name = '' OR amount IS NULL OR amount <= 0) AS ok
  FROM ({FIRST_DELIVERIES_SQL})),
per AS (
  SELECT b.batch_id, COUNT(s.request_id) FILTER (WHERE s.ok) AS accepted,
         COUNT(s.request_id) FILTER (WHERE NOT s.ok) AS rejected,
         COALESCE(SUM(s.amount) FILTER (WHERE s.ok), 0) AS amount
  FROM (SELECT DISTINCT batch_id FROM expense_inserts) b LEFT JOIN s ON s.batch_id = b.batch_id
  GROUP BY b.batch_id),
base AS (SELECT COUNT(*) AS n, COALESCE(SUM(amount), 0) AS a FROM expenses)
SELECT batch_id, accepted::BIGINT AS accepted, rejected::BIGINT AS rejected,
       (base.n + SUM(accepted) OVER (ORDER BY batch_id))::BIGINT AS rows_after,
       (base.a + SUM(amount) OVER (ORDER BY batch_id))::DECIMAL(18,2) AS amount_after
FROM per, base
"""
