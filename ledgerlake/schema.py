"""Declared schemas, the category list and the fixed parameters of the analyses."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

EXPENSE_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("ledger_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("is_paid", T.BooleanType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("attachment_name", T.StringType()),
    T.StructField("attachment_type", T.StringType()),
    T.StructField("attachment_data", T.BinaryType()),
]
EXPENSES = T.StructType(EXPENSE_FIELDS)
EXPENSE_COLUMNS = [f.name for f in EXPENSE_FIELDS]
ATTACHMENT_COLUMNS = ["attachment_name", "attachment_type", "attachment_data"]

EXPENSE_DOCS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

EXPENSE_INSERTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("ledger_id", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("date", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("attachment_name", T.StringType()),
    T.StructField("attachment_type", T.StringType()),
    T.StructField("attachment_data", T.BinaryType()),
])

EXPENSE_EDITS = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("edited_at", T.TimestampType())]
    + [
        T.StructField("ledger_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("is_paid", T.BooleanType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("attachment_name", T.StringType()),
        T.StructField("attachment_type", T.StringType()),
        T.StructField("attachment_data", T.BinaryType()),
    ]
)

EXPENSE_DELETES = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

# Spark's binaryFile schema: one row per file of a folder.
RECEIPT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

TABLES = {
    "expenses": EXPENSES,
    "expense_docs": EXPENSE_DOCS,
    "expense_inserts": EXPENSE_INSERTS,
    "expense_edits": EXPENSE_EDITS,
    "expense_deletes": EXPENSE_DELETES,
    "receipt_files": RECEIPT_FILES,
}

# The known categories as stored, in the order of the category form.
CATEGORIES = [
    "Água", "Energia", "Aluguel", "Internet", "Alimentação", "Transporte", "Saúde",
    "Educação", "Lazer", "Roupas", "Trabalho", "Viagem", "Outros",
]
DEFAULT_CATEGORY = "Outros"

# The emoji token that the category form puts, with one space, before each stored
# value, in the same order as CATEGORIES ("Outros" has none). The Viagem token is
# two code points: U+1F3D6 followed by U+FE0F.
CATEGORY_TOKENS = [
    "\U0001F4A7", "⚡", "\U0001F3E0", "\U0001F310", "\U0001F354", "\U0001F68C",
    "\U0001F3E5", "\U0001F4DA", "\U0001F389", "\U0001F457", "\U0001F4BC", "\U0001F3D6️",
]

RENT = "Aluguel"
# Categories that have a saving tip when they are a year's costliest non-rent one.
TIP_CATEGORIES = ["Energia", "Água", "Internet"]

SPIKE_FACTOR = 1.5       # a day is a spike above 1.5 times the mean day
FORECAST_SPAN = 3        # months in the trailing forecast window

# Column names of the day x category matrix: one per non-rent known category.
PIVOT_COLUMNS = [
    ("agua", "Água"), ("energia", "Energia"), ("internet", "Internet"),
    ("alimentacao", "Alimentação"), ("transporte", "Transporte"), ("saude", "Saúde"),
    ("educacao", "Educação"), ("lazer", "Lazer"), ("roupas", "Roupas"),
    ("trabalho", "Trabalho"), ("viagem", "Viagem"), ("outros", "Outros"),
]
