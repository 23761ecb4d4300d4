"""Make this package importable in the Python workers of a session.

Operators that run Python on the executors refer to functions of this package. A
cluster that was started without it (no ``--py-files``) gets it as a zip file.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parent.parent
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors, once for each Spark application."""
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-package-"), f"{_PACKAGE.name}.zip")
    with zipfile.ZipFile(archive, "w") as files:
        for source in sorted(_PACKAGE.rglob("*.py")):
            files.write(source, source.relative_to(_PACKAGE.parent))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)
