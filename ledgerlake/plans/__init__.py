"""Ready-made jobs. Each takes ``(spark, base_dir)``, reads the stored tables
under ``base_dir`` with their declared schemas, and returns one DataFrame.

Jobs about one month default to March 2024 and jobs about one year to 2024 (the
examples used throughout the documentation); pass ``month=`` / ``year=`` to choose.
"""

DEFAULT_MONTH = 3
DEFAULT_YEAR = 2024
