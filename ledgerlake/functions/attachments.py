"""Attachment expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_URI_PREFIX = "data:application/octet-stream;base64,"
DEFAULT_FILE_NAME = "Anexo"


def attachment_state(data: Column, mime: Column) -> Column:
    """``none`` (no or empty bytes), ``invalid_type`` (no MIME type), ``image``,
    ``pdf`` or ``unsupported``, tested in that order, case-sensitively."""
    return (
        F.when(data.isNull() | (F.length(data) == 0), F.lit("none"))
        .when(mime.isNull(), F.lit("invalid_type"))
        .when(mime.contains("image"), F.lit("image"))
        .when(mime.contains("pdf"), F.lit("pdf"))
        .otherwise(F.lit("unsupported"))
    )


def data_uri(data: Column) -> Column:
    """A download URI with standard padded base64 and no line breaks.

    Spark's ``base64`` wraps MIME-style every 76 characters; the breaks are removed.
    """
    encoded = F.regexp_replace(F.base64(data), "[\\r\\n]", "")
    return F.concat(F.lit(DATA_URI_PREFIX), encoded)


def file_name_or_default(name: Column) -> Column:
    return F.coalesce(name, F.lit(DEFAULT_FILE_NAME))
