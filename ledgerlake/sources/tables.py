"""Read the stored tables with their declared schemas.

A declared schema means no inference pass over the files and a failure when a
file lacks a column or has another type for it (for example a DOUBLE amount where
DECIMAL(18,2) is declared). Selecting columns after ``read_table`` prunes the Parquet scan, so a
report that never shows attachments never reads their bytes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schema as S


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the stored tables (``expenses``, ``expense_docs``, ``expense_inserts``,
    ``expense_edits``, ``expense_deletes``, ``receipt_files``) under ``base_dir``."""
    path, declared = table_path(base_dir, name), S.TABLES[name]
    missing = set(declared.names) - set(spark.read.parquet(path).columns)
    if missing:  # Spark would read them as NULL
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(declared).parquet(path)


def read_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "expenses")


def table_state(spark: SparkSession, base_dir: str, name: str) -> str:
    """A digest of where a stored table is and of its files' sizes and times of change. The
    files are listed, not read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr((base_dir, sorted(found))).encode()).hexdigest()[:16]
