"""The JSON-lines export of ragged expense documents (relaxed Extended JSON).

Each line is parsed once into a VARIANT with ``try_parse_json`` (a cut-off line
gives NULL instead of failing the job); fields are then read by path, which tells
an absent field from a JSON null and a string from a number, all inside the JVM.

Field rules:

* amount: a JSON number rounded half-up to cents; a string read as a decimal after
  every ',' becomes '.' (so "12,50" is 12.50, "1.234,56" and "R$ 12,50" are NULL).
* date, payment_date: {"$date": ISO text or {"$numberLong": ms}} gives the UTC
  calendar date; text is read as yyyy-MM-dd, else day-first d/M/yyyy; impossible
  dates are NULL.
* ledger_id 0, notes '' and is_paid false when absent or null.
* errors: ``bad_amount`` when an amount is present, not null and unreadable; then
  ``bad_date`` when the date is absent, null or unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.functions import utc_date

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field(name: str) -> Column:
    return F.expr(f"variant_get(_v, '$.{name}')")


def _get(path: str, type_: str) -> Column:
    return F.expr(f"try_variant_get(_v, '{path}', '{type_}')")


def _kind(value: Column) -> Column:
    """The JSON kind of a variant value: STRING, a number type, OBJECT<...>, VOID
    for null, or NULL when absent."""
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All JSON-lines files under ``folder`` in one batch, as (source_file, line_no,
    exported_at, line) rows; a file's modification time stands for its export time.

    Large files are read in splits by several tasks. A line's number is its place in
    its split plus the lines of the file's earlier splits, which are counted first.
    Blank lines count but are left out.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
             .select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("_split"),
                     F.col("_metadata.file_modification_time").alias("exported_at"),
                     F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")))
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("source_file", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    return (lines.join(splits, ["source_file", "_split"]).where(F.col("line") != "")
            .select("source_file", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
                    "exported_at", "line"))


def export_lines(ledger: DataFrame) -> DataFrame:
    """Each expense as one line of an export file: a JSON document without its NULL
    fields, in a single column ``line``."""
    def day(name: str) -> Column:
        # The text of a date doesn't depend on the session's time zone.
        text = F.concat(F.col(name).cast("string"), F.lit("T00:00:00Z"))
        return F.when(F.col(name).isNotNull(), F.struct(text.alias("$date"))).alias(name)

    data = F.struct(F.base64("attachment_data").alias("base64"), F.lit("00").alias("subType"))
    written = {
        "id": F.struct(F.col("id").alias("$oid")).alias("_id"),
        "date": day("date"), "payment_date": day("payment_date"),
        "attachment_data": F.when(F.col("attachment_data").isNotNull(), F.struct(data.alias("$binary")))
        .alias("attachment_data"),
    }
    fields = F.struct(*[written.get(name, F.col(name)) for name in S.EXPENSE_COLUMNS])
    return ledger.select(F.to_json(fields, {"ignoreNullFields": "true"}).alias("line"))


def parse_lines(docs: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed line or NULL) and ``valid``: a JSON object whose
    ``_id`` holds an ``$oid`` string.

    The parser stops after the first value, so a line is parsed as the first item of a
    list with a known second one: text after the object then shows. Of a repeated key
    the last value counts.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = docs.withColumn("_list", F.expr("try_parse_json('[' || line || ',0]')"))
    alone = F.expr("try_variant_get(_list, '$[1]', 'int') = 0 AND variant_get(_list, '$[2]') IS NULL")
    parsed = listed.withColumn("_v", F.when(alone, F.expr("variant_get(_list, '$[0]')"))).drop("_list")
    oid = F.expr("try_variant_get(_v, '$._id[\"$oid\"]', 'string')")
    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    oid_kind = F.schema_of_variant(F.expr("variant_get(_v, '$._id[\"$oid\"]')"))
    valid = is_object & F.coalesce(oid_kind == F.lit("STRING"), F.lit(False))
    return parsed.withColumn("valid", valid).withColumn("_oid", F.when(valid, oid))


def amount_of(value: Column) -> tuple[Column, Column]:
    """(amount, unreadable) for an amount variant value (NULL when absent)."""
    kind = _kind(value)
    number = F.when(_is_number(kind), F.try_variant_get(value, "$", "decimal(18,2)"))
    text = F.try_variant_get(value, "$", "string")
    from_text = F.when(kind == F.lit("STRING"), F.translate(text, ",", ".").try_cast(S.MONEY))
    present = value.isNotNull() & (kind != F.lit("VOID"))
    unreadable = present & ~_is_number(kind) & from_text.isNull()
    return F.coalesce(number, from_text), F.coalesce(unreadable, F.lit(False))


def date_of(value: Column) -> Column:
    """Calendar date of a date variant value, NULL when absent, null or unreadable."""
    kind = _kind(value)
    iso = F.try_variant_get(value, '$["$date"]', "string")
    millis = F.coalesce(F.try_variant_get(value, '$["$date"]["$numberLong"]', "bigint"),
                        F.when(_is_number(_kind(F.try_variant_get(value, '$["$date"]', "variant"))),
                               F.try_variant_get(value, '$["$date"]', "bigint")))
    from_object = F.coalesce(
        utc_date(F.try_to_timestamp(iso)),
        utc_date(F.timestamp_millis(millis)))
    text = F.try_variant_get(value, "$", "string")
    from_text = F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "d/M/yyyy"))
    return (F.when(kind.startswith("OBJECT"), from_object)
            .when(kind == F.lit("STRING"), from_text))


def typed_documents(docs: DataFrame, parsed: DataFrame | None = None, fill_absent: bool = True) -> DataFrame:
    """Every valid line as a typed ledger row with ``errors`` and its origin
    (source_file, line_no, exported_at). ``parsed`` reuses ``parse_lines(docs)``.
    Without ``fill_absent`` an absent ledger_id, notes or is_paid stays NULL."""
    def default(value: Column, filled: Column) -> Column:
        return F.coalesce(value, filled) if fill_absent else value

    lines = (parsed if parsed is not None else parse_lines(docs)).where(F.col("valid"))
    amount, bad_amount = amount_of(_field("amount"))
    date = date_of(_field("date"))
    bad_date = date.isNull()
    b64 = F.coalesce(_get('$.attachment_data["$binary"].base64', "string"),
                     _get('$.attachment_data["$binary"]', "string"))
    errors = F.filter(F.array(F.when(bad_amount, F.lit("bad_amount")),
                              F.when(bad_date, F.lit("bad_date"))), lambda e: e.isNotNull())
    return lines.select(
        "source_file", "line_no", "exported_at",
        F.col("_oid").alias("id"),
        default(_get("$.ledger_id", "bigint"), F.lit(0).cast("bigint")).alias("ledger_id"),
        _get("$.name", "string").alias("name"),
        amount.alias("amount"),
        date.alias("date"),
        _get("$.category", "string").alias("category"),
        default(_get("$.notes", "string"), F.lit("")).alias("notes"),
        default(_get("$.is_paid", "boolean"), F.lit(False)).alias("is_paid"),
        date_of(_field("payment_date")).alias("payment_date"),
        _get("$.attachment_name", "string").alias("attachment_name"),
        _get("$.attachment_type", "string").alias("attachment_type"),
        F.try_to_binary(b64, F.lit("base64")).alias("attachment_data"),
        errors.alias("errors"),
    )


def quarantine(docs: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Lines that are not a JSON object with ``_id.$oid``, with file and line number."""
    lines = parsed if parsed is not None else parse_lines(docs)
    return lines.where(~F.col("valid")).select("source_file", "line_no", "exported_at", "line")


_DOC_PAYLOAD = [c for c in S.EXPENSE_COLUMNS if c != "id"] + ["errors"]


def latest_documents(typed: DataFrame, keep_origin: bool = False) -> DataFrame:
    """One row per document id: the latest exported_at wins, then the greater
    source_file, then the greater line_no. An aggregation (max of a struct), so
    many re-exports of one document are combined inside each task first.
    ``keep_origin`` keeps exported_at, source_file and line_no, so results can be
    merged again (the rule is associative)."""
    origin = ["exported_at", "source_file", "line_no"]
    best = F.max(F.struct(*origin, *_DOC_PAYLOAD)).alias("_b")
    kept = origin if keep_origin else []
    return typed.groupBy("id").agg(best).select(
        "id", *[F.col(f"_b.{c}").alias(c) for c in _DOC_PAYLOAD + kept])


def import_ledger(docs: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """The typed ledger (with ``errors``) from raw export lines."""
    return latest_documents(typed_documents(docs, parsed)).select(*S.EXPENSE_COLUMNS, "errors")


# The text of a top-level JSON number value of "amount" in the raw line. A VARIANT
# keeps a number's value but not its spelling (1232.0 comes back as 1232), so the
# raw text of numbers is taken from the line itself. Inside JSON strings quotes are
# escaped, so an unescaped "amount" followed by ':' is a key; a nested object may have
# one too, so the text must also have the field's value.
_RAW_NUMBER_AMOUNT = r'"amount"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def amount_parse(docs: DataFrame) -> DataFrame:
    """Each line that is a JSON object with an amount field (null included): the
    raw JSON text of the amount (strings keep their quotes) and its reading as
    cents-exact decimal. An ``_id`` is not needed here."""
    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    lines = parse_lines(docs).where(is_object)
    value = _field("amount")
    amount, _ = amount_of(value)
    number = F.try_variant_get(value, "$", "double")
    written = F.filter(F.regexp_extract_all("line", F.lit(_RAW_NUMBER_AMOUNT), 1),
                       lambda text: text.try_cast("double") == number)
    raw = F.when(_is_number(_kind(value)), F.get(written, F.size(written) - 1)).otherwise(F.to_json(value))
    return (lines.where(value.isNotNull())
            .select("source_file", "line_no", raw.alias("raw"), amount.alias("amount")))


def import_error_summary(docs: DataFrame) -> DataFrame:
    """Per export file: lines, invalid lines, and valid lines with an unreadable
    amount or date. Every line counts, re-exported documents included."""
    lines = parse_lines(docs)
    amount, bad_amount = amount_of(_field("amount"))
    bad_date = date_of(_field("date")).isNull()
    valid = F.col("valid")
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~valid, F.lit(1))).alias("invalid"),
        F.count(F.when(valid & bad_amount, F.lit(1))).alias("bad_amount"),
        F.count(F.when(valid & bad_date, F.lit(1))).alias("bad_date"))
