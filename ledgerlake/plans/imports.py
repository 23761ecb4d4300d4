"""Jobs over the JSON-lines export of expense documents."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schema as S
from ledgerlake.session import warehouse_dir
from ledgerlake.sources import exports, versions
from ledgerlake.sources.tables import read_table


def amount_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export line's raw amount text and its reading as cents-exact decimal."""
    return exports.amount_parse(read_table(spark, base_dir, "expense_docs"))


def import_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: lines, unreadable lines, and documents with unreadable amount or
    date."""
    return exports.import_error_summary(read_table(spark, base_dir, "expense_docs"))


def ledger_import_export(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed ledger from the export. The quarantined lines and the typed ledger are
    written under ``warehouse``; the typed ledger is returned as read back."""
    docs = read_table(spark, base_dir, "expense_docs")
    root = f"{(warehouse or warehouse_dir(spark)).rstrip('/')}/import-{uuid.uuid4().hex}"
    # Both outputs come from one parse of every line, kept on executor disk for
    # the two writes (a lost block is parsed again from the export).
    parsed = exports.parse_lines(docs).persist(StorageLevel.DISK_ONLY)
    try:
        exports.quarantine(docs, parsed).write.mode("errorifexists").parquet(f"{root}/quarantine")
        exports.import_ledger(docs, parsed).write.mode("errorifexists").parquet(f"{root}/ledger")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{root}/ledger")


def ledger_backup_restore(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the stored ledger as a folder of JSON-lines files and rebuild it from that
    folder alone, as a new committed version; unreadable lines are committed beside it
    as ``quarantine``. Returns the restored ledger."""
    root = (warehouse or warehouse_dir(spark)).rstrip("/")
    folder = f"{root}/backup-{uuid.uuid4().hex}"
    exports.export_lines(read_table(spark, base_dir, "expenses")).write.text(folder, lineSep="\n")
    return restore_ledger(spark, folder, f"{root}/restored_ledger")


def restore_ledger(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The ledger in a backup folder, written as the next version under ``root``."""
    docs = exports.read_export_folder(spark, folder)
    parsed = exports.parse_lines(docs)
    restored = versions.commit_next(exports.typed_documents(docs, parsed, fill_absent=False), root,
                                    side={"quarantine": exports.quarantine(docs, parsed)})
    return restored.select(*S.EXPENSE_COLUMNS)


# ---- reference SQL (DuckDB, tables registered as views under their names) -----

PARSED_LINES_SQL = """
WITH l AS (SELECT *, json_valid(line) AS ok FROM expense_docs),
v AS (
  SELECT *, CASE WHEN ok THEN json_type(line) = 'OBJECT'
                 AND COALESCE(json_type(json_extract(line, '$._id."$oid"')) = 'VARCHAR', false)
            ELSE false END AS valid
  FROM l),
f AS (
  SELECT *,
    CASE WHEN valid THEN json_extract(line, '$.amount') END AS a,
    CASE WHEN valid THEN json_extract(line, '$.date') END AS d,
    CASE WHEN valid THEN json_extract(line, '$.payment_date') END AS pd
  FROM v),
p AS (
  SELECT *,
    CASE WHEN json_type(a) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(a::VARCHAR AS DECIMAL(18,2))
         WHEN json_type(a) = 'VARCHAR' THEN TRY_CAST(replace(a ->> '$', ',', '.') AS DECIMAL(18,2)) END AS amount,
    CASE WHEN json_type(d) = 'OBJECT' THEN TRY_CAST(left(d ->> '$."$date"', 10) AS DATE)
         WHEN json_type(d) = 'VARCHAR' THEN COALESCE(try_strptime(d ->> '$', '%Y-%m-%d')::DATE,
                                                     try_strptime(d ->> '$', '%d/%m/%Y')::DATE) END AS date,
    CASE WHEN json_type(pd) = 'OBJECT' THEN TRY_CAST(left(pd ->> '$."$date"', 10) AS DATE)
         WHEN json_type(pd) = 'VARCHAR' THEN COALESCE(try_strptime(pd ->> '$', '%Y-%m-%d')::DATE,
                                                      try_strptime(pd ->> '$', '%d/%m/%Y')::DATE) END
      AS payment_date
  FROM f)
SELECT *,
  COALESCE(a IS NOT NULL AND json_type(a) <> 'NULL' AND json_type(a) NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           AND amount IS NULL, false) AS bad_amount,
  date IS NULL AS bad_date
FROM p
"""

AMOUNT_READINGS_SQL = """
WITH o AS (
  SELECT source_file, line_no, json_extract(line, '$.amount') AS a
  FROM expense_docs WHERE json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT')
SELECT source_file, line_no, a::VARCHAR AS raw,
  CASE WHEN json_type(a) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN TRY_CAST(a::VARCHAR AS DECIMAL(18,2))
       WHEN json_type(a) = 'VARCHAR' THEN TRY_CAST(replace(a ->> '$', ',', '.') AS DECIMAL(18,2)) END AS amount
FROM o WHERE a IS NOT NULL
"""

IMPORT_ERRORS_SQL = f"""
SELECT source_file, COUNT(*)::BIGINT AS lines, count_if(NOT valid)::BIGINT AS invalid,
       count_if(valid AND bad_amount)::BIGINT AS bad_amount, count_if(valid AND bad_date)::BIGINT AS bad_date
FROM ({PARSED_LINES_SQL}) GROUP BY source_file
"""

IMPORTED_LEDGER_SQL = f"""
WITH t AS (
  SELECT line ->> '$._id."$oid"' AS id,
         COALESCE(TRY_CAST(json_extract(line, '$.ledger_id')::VARCHAR AS BIGINT), 0) AS ledger_id,
         line ->> '$.name' AS name, amount, date, line ->> '$.category' AS category,
         COALESCE(line ->> '$.notes', '') AS notes,
         COALESCE(TRY_CAST(json_extract(line, '$.is_paid')::VARCHAR AS BOOLEAN), false) AS is_paid,
         payment_date, line ->> '$.attachment_name' AS attachment_name,
         line ->> '$.attachment_type' AS attachment_type,
         from_base64(line ->> '$.attachment_data."$binary".base64') AS attachment_data,
         list_filter([CASE WHEN bad_amount THEN 'bad_amount' END, CASE WHEN bad_date THEN 'bad_date' END],
                     lambda e: e IS NOT NULL) AS errors,
         exported_at, source_file, line_no
  FROM ({PARSED_LINES_SQL}) WHERE valid)
SELECT * EXCLUDE (exported_at, source_file, line_no, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, source_file DESC, line_no DESC) AS rn
  FROM t) WHERE rn = 1
"""
