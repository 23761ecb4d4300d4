"""ledgerlake: household expense ledgers as Spark DataFrame jobs.

Every job takes and returns DataFrames (or Columns), holds many ledgers at once,
and keys all of its grouping, windows and joins by ``ledger_id``.

Subpackages:

* ``sources``   -- reading the stored tables, the JSON-lines export, the receipt
                   folder, and writing ledger versions.
* ``functions`` -- Column expressions: dates, money and percent text, categories,
                   attachment states.
* ``operators`` -- DataFrame -> DataFrame building blocks: filters, totals,
                   annual analysis, change batches, receipts, data quality.
* ``plans``     -- ready-made jobs of ``(spark, base_dir)`` that read the tables
                   under ``base_dir`` and return one result DataFrame each.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
