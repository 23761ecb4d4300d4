"""Change batches against the stored ledger: submitted inserts, edits addressed
by (ledger_id, id), and delete requests.

Plain Parquet has no UPDATE, DELETE or MERGE, so every operation here returns the
new ledger as a DataFrame; ``sources.versions`` writes it as a new version.

Scale notes. Every join is on (ledger_id, id) or (ledger_id, request_id), keys
that are unique or nearly so, so even a very large ledger spreads evenly over the
shuffle. Adaptive execution turns a join into a broadcast only when the change
side, measured at run time, is under the broadcast threshold. Resolving several
edits or deliveries of one key is an aggregation (``min``/``max`` of a struct), so
repeated rows are combined inside each task before they are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.functions import category_clean, utc_date
from ledgerlake.operators.filters import filter_month
from ledgerlake.operators.reports import money_sum

KEY = ["ledger_id", "id"]
SUBMISSION = ["ledger_id", "request_id"]
_SUBMISSION_PAYLOAD = ["name", "amount", "date", "category", "notes", *S.ATTACHMENT_COLUMNS]
_EDIT_FIELDS = ["name", "amount", "date", "category", "notes", "is_paid", "payment_date"]


# ---- inserts ------------------------------------------------------------------

def best_delivery(inserts: DataFrame) -> DataFrame:
    """(ledger_id, request_id, ``_f``): the submission's best delivery as a struct
    ordered by batch_id, submitted_at, validity, then the other fields.

    ``min`` of the struct is associative, so the same expression serves a batch
    aggregation (combined map-side) and a streaming aggregation (kept in state)."""
    invalid = validation_error(F.col("name"), F.col("amount")).isNotNull()
    first = F.min(F.struct("batch_id", "submitted_at", invalid.alias("_invalid"), *_SUBMISSION_PAYLOAD))
    return inserts.groupBy(*SUBMISSION).agg(first.alias("_f"))


def flatten_delivery(best: DataFrame) -> DataFrame:
    return best.select(*SUBMISSION, *[F.col(f"_f.{c}").alias(c)
                                      for c in ["batch_id", "submitted_at", *_SUBMISSION_PAYLOAD]])


def submissions(inserts: DataFrame) -> DataFrame:
    """One row per (ledger_id, request_id): the delivery with the lowest batch_id,
    then the earliest submitted_at. Retries and late copies count once.

    Deliveries that tie on both but differ in content are resolved
    deterministically: a delivery that passes validation first, then by the
    remaining fields in column order (NULL first)."""
    return flatten_delivery(best_delivery(inserts))


def validation_error(name: Column, amount: Column) -> Column:
    """The first rule a submission breaks: ``name_required`` (NULL or ''), then
    ``amount_not_positive`` (NULL or <= 0); NULL when valid. No trimming."""
    return (F.when(name.isNull() | (name == F.lit("")), F.lit("name_required"))
            .when(amount.isNull() | (amount <= 0), F.lit("amount_not_positive")))


def expense_validate(inserts: DataFrame) -> DataFrame:
    subs = submissions(inserts)
    return subs.select(*SUBMISSION, validation_error(F.col("name"), F.col("amount")).alias("error"))


def expense_id(ledger_id: Column, request_id: Column) -> Column:
    """A stable 24-digit lower-case hex id: the same submission always gets the
    same id, so a retried or replayed batch cannot insert it twice."""
    return F.substring(F.sha2(F.concat_ws(":", ledger_id.cast("string"), request_id), 256), 1, 24)


def as_ledger_rows(subs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted submissions as ledger rows: cleaned category, UTC calendar date,
    notes '' when NULL, unpaid, no payment date; ``request_id`` and the ``keep``
    columns carried along."""
    return subs.select(
        expense_id(F.col("ledger_id"), F.col("request_id")).alias("id"),
        "ledger_id", "name", "amount",
        utc_date(F.col("date")).alias("date"),
        category_clean(F.col("category")).alias("category"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
        F.lit(False).alias("is_paid"),
        F.lit(None).cast("date").alias("payment_date"),
        *S.ATTACHMENT_COLUMNS, "request_id", *keep)


class InsertResult(NamedTuple):
    accepted: DataFrame   # one ledger row per accepted submission, with request_id
    rejected: DataFrame   # ledger_id, request_id, batch_id, error
    appended: DataFrame   # accepted rows not yet in the ledger
    ledger: DataFrame     # the new ledger: stored rows plus appended rows


def add_expenses(ledger: DataFrame, inserts: DataFrame) -> InsertResult:
    subs = submissions(inserts).withColumn("error", validation_error(F.col("name"), F.col("amount")))
    accepted = as_ledger_rows(subs.where(F.col("error").isNull()))
    rejected = subs.where(F.col("error").isNotNull()).select(*SUBMISSION, "batch_id", "error")
    appended = accepted.join(existing_keys(ledger, accepted), KEY, "left_anti").select(*accepted.columns)
    new_ledger = ledger.select(*S.EXPENSE_COLUMNS).unionByName(appended.select(*S.EXPENSE_COLUMNS))
    return InsertResult(accepted, rejected, appended, new_ledger)


# ---- edits --------------------------------------------------------------------

def distinct_edits(edits: DataFrame) -> DataFrame:
    """Rows with equal seq are copies of one edit: keep one."""
    return edits.dropDuplicates(["seq"])


def edit_reason(known: Column, amount: Column) -> Column:
    return (F.when(~known, F.lit("unknown_expense"))
            .when(amount.isNull(), F.lit("null_amount"))
            .when(amount < 0, F.lit("negative_amount")))


def existing_keys(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """The (ledger_id, id) keys of ``batch`` that the ledger holds.

    The ledger's keys are semi-joined with the batch's distinct keys, so when the
    batch is small adaptive execution broadcasts it and the ledger is scanned
    without being shuffled; the result is at most the batch's size."""
    return ledger.select(*KEY).join(batch.select(*KEY).distinct(), KEY, "left_semi")


def classified_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Every distinct edit with ``reason`` (NULL when accepted)."""
    edits = distinct_edits(edits)
    keys = existing_keys(ledger, edits).withColumn("_known", F.lit(True))
    tagged = edits.join(keys, KEY, "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return tagged.withColumn("reason", edit_reason(known, F.col("amount"))).drop("_known")


def edit_rejects(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    return (classified_edits(ledger, edits).where(F.col("reason").isNotNull())
            .select("seq", "ledger_id", "id", "reason"))


def accepted_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    return classified_edits(ledger, edits).where(F.col("reason").isNull()).drop("reason")


def usable_edits(edits: DataFrame) -> DataFrame:
    """Distinct edits whose amount is usable (not NULL, not negative). Whether the
    addressed expense exists is left to the join that applies them: an edit of an
    unknown key simply matches nothing, so no pass over the ledger is spent on it."""
    return distinct_edits(edits).where(F.col("amount").isNotNull() & (F.col("amount") >= 0))


def resolve_edits(accepted: DataFrame) -> DataFrame:
    """Per edited expense: the number of edits, the winning (highest-seq) edit's
    fields, and the attachment of the highest-seq edit that carries one."""
    win = F.max(F.struct("seq", *_EDIT_FIELDS)).alias("_w")
    att = F.max(F.when(F.col("attachment_data").isNotNull(),
                       F.struct("seq", *S.ATTACHMENT_COLUMNS))).alias("_a")
    return accepted.groupBy(*KEY).agg(F.count(F.lit(1)).alias("edits"), win, att)


def latest_edit_per_expense(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    resolved = resolve_edits(accepted_edits(ledger, edits))
    return resolved.select("ledger_id", "id", "edits", F.col("_w.seq").alias("winning_seq"),
                           F.col("_a.seq").alias("attachment_seq"))


def payment_status(is_paid: Column, payment_date: Column) -> Column:
    """The payment date only when paid."""
    return F.when(is_paid, payment_date)


def edit_payment_status(edits: DataFrame) -> DataFrame:
    return distinct_edits(edits).select(
        "seq", "is_paid", payment_status(F.col("is_paid"), F.col("payment_date")).alias("payment_date"))


def apply_resolved(ledger: DataFrame, resolved: DataFrame, flag: str | None = None) -> DataFrame:
    """Overlay resolved edits on the ledger: one output row per ledger row. With
    ``flag``, a boolean column of that name tells which rows an edit reached."""
    joined = ledger.join(resolved.drop("edits"), KEY, "left")
    hit = F.col("_w").isNotNull()
    def w(c: str) -> Column:
        return F.col(f"_w.{c}")

    fields = {
        "name": w("name"), "amount": w("amount"), "date": w("date"),
        "category": category_clean(w("category")),
        "notes": w("notes"), "is_paid": w("is_paid"),
        "payment_date": payment_status(w("is_paid"), w("payment_date")),
    }
    cols = []
    for c in S.EXPENSE_COLUMNS:
        if c in fields:
            cols.append(F.when(hit, fields[c]).otherwise(F.col(c)).alias(c))
        elif c in S.ATTACHMENT_COLUMNS:
            cols.append(F.when(F.col("_a").isNotNull(), F.col(f"_a.{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    if flag:
        cols.append(hit.alias(flag))
    return joined.select(*cols)


class EditResult(NamedTuple):
    ledger: DataFrame     # every ledger row, edits applied
    rejected: DataFrame   # seq, ledger_id, id, reason


def edit_expenses(ledger: DataFrame, edits: DataFrame) -> EditResult:
    """The edited ledger and the rejected edits. The ledger is joined once with the
    resolved edits; only the rejects report checks the edits against its keys."""
    resolved = resolve_edits(usable_edits(edits))
    return EditResult(apply_resolved(ledger, resolved), edit_rejects(ledger, edits))


def edit_history(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """What every accepted edit really changed: ``previous_seq`` (the expense's accepted
    edit before it), ``changed`` (names of the columns whose values differ, in table
    order), ``amount_before`` and ``amount_after``.

    An expense's stored row and its accepted edits, in seq order, are the states it went
    through, so each edit is compared with the state before it. Receipts are compared by
    their SHA-256, so their bytes are never shuffled or sorted.
    """
    receipt = F.struct("attachment_name", "attachment_type", F.sha2("attachment_data", 256).alias("attachment_data"))
    edits = usable_edits(edits).select(
        *KEY, "seq", "name", "amount", "date", category_clean(F.col("category")).alias("category"), "notes", "is_paid",
        payment_status(F.col("is_paid"), F.col("payment_date")).alias("payment_date"),
        F.when(F.col("attachment_data").isNotNull(), receipt).alias("_receipt"))
    stored = (ledger.select(*KEY, F.lit(None).cast("bigint").alias("seq"), *_EDIT_FIELDS, receipt.alias("_receipt"))
              .join(edits.select(*KEY).distinct(), KEY, "left_semi"))
    in_order = Window.partitionBy(*KEY).orderBy(F.col("seq").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (stored.unionByName(edits)
              .withColumn("_known", F.first(F.col("seq").isNull()).over(so_far))
              .withColumn("_receipt", F.last("_receipt", ignorenulls=True).over(so_far))
              .select(*KEY, "seq", "_known", F.struct(
                  "seq", *_EDIT_FIELDS, *[F.col(f"_receipt.{c}").alias(c) for c in S.ATTACHMENT_COLUMNS]).alias("_after"))
              .withColumn("_before", F.lag("_after").over(in_order)))
    differing = [F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(f"_after.{c}")), F.lit(c))
                 for c in S.EXPENSE_COLUMNS if c not in KEY]
    return states.where(F.col("_known") & F.col("seq").isNotNull()).select(
        "seq", *KEY, F.col("_before.seq").alias("previous_seq"), F.array_compact(F.array(*differing)).alias("changed"),
        F.col("_before.amount").alias("amount_before"), F.col("_after.amount").alias("amount_after"))


def lookup_by_name(ledger: DataFrame, names: DataFrame, month: int | None = None,
                   year: int | None = None) -> DataFrame:
    """For each distinct (ledger_id, name) asked for, the ledger's expense with
    exactly that name and the lowest id, with its date and amount. With
    ``month`` and ``year``, only expenses of that month are candidates (the
    month the name was picked from), so a recurring expense of another month is
    never chosen.

    Only expenses with a wanted name are aggregated: a short list of names is
    broadcast, so the rest of the ledger is scanned but never shuffled."""
    wanted = names.where(F.col("name").isNotNull()).select("ledger_id", "name").distinct()
    if month is not None and year is not None:
        ledger = filter_month(ledger, month, year)
    return (ledger.select("ledger_id", "name", "id", "date", "amount").join(wanted, ["ledger_id", "name"], "left_semi")
            .groupBy("ledger_id", "name").agg(F.min(F.struct("id", "date", "amount")).alias("_f"))
            .select("ledger_id", "name", F.col("_f.id").alias("id"), F.col("_f.date").alias("date"),
                    F.col("_f.amount").alias("amount")))


def find_by_name(ledger: DataFrame, ledger_id: int, name: str) -> DataFrame:
    """One ledger's expense with exactly this name and the lowest id, if there is any. Both
    values reach the scan, which skips the files and row groups without them."""
    found = ledger.where((F.col("ledger_id") == ledger_id) & (F.col("name") == name))
    return found.groupBy("ledger_id", "name").agg(F.min(F.struct("id", "date", "amount")).alias("_f")).select(
        "ledger_id", "name", "_f.id", "_f.date", "_f.amount")


# ---- deletes ------------------------------------------------------------------

def delete_keys(deletes: DataFrame) -> DataFrame:
    return deletes.select(*KEY).distinct()


def delete_expenses(ledger: DataFrame, deletes: DataFrame) -> DataFrame:
    """Rows named by no request (exact, case-sensitive match on both keys), in the
    ledger's own column order."""
    return ledger.join(delete_keys(deletes), KEY, "left_anti").select(*ledger.columns)


def deleted_count(ledger: DataFrame, deletes: DataFrame) -> DataFrame:
    """Per ledger that asked for deletions, the stored rows really removed."""
    removed = (ledger.select(*KEY).join(delete_keys(deletes), KEY, "left_semi")
               .groupBy("ledger_id").agg(F.count(F.lit(1)).alias("removed")))
    asked = deletes.select("ledger_id").distinct()
    return (asked.join(removed, "ledger_id", "left")
            .select("ledger_id", F.coalesce(F.col("removed"), F.lit(0)).cast("bigint").alias("removed")))


# ---- everything at once -------------------------------------------------------

class ChangeResult(NamedTuple):
    ledger: DataFrame          # the new ledger
    summary: DataFrame         # per ledger: rows_before, edited, deleted, inserted, rows_after, amount_after
    rejected_inserts: DataFrame
    rejected_edits: DataFrame


def apply_changes(ledger: DataFrame, inserts: DataFrame, edits: DataFrame,
                  deletes: DataFrame) -> ChangeResult:
    """Edits, then deletes, then inserts, as one new ledger and a per-ledger summary.

    Edits apply to stored rows only (a row inserted in the same batch cannot be
    edited before it has an id), and a deleted row counts as edited when an
    accepted edit addressed it. Edits and deletes meet the ledger in joins on the
    same key, so the ledger is shuffled once for both. The summary is one
    aggregation over the tagged union of old and inserted rows, so no per-ledger
    join is needed."""
    edited = apply_resolved(ledger, resolve_edits(usable_edits(edits)), flag="_edited")
    gone = delete_keys(deletes).withColumn("_deleted", F.lit(True))
    tagged = (edited.join(gone, KEY, "left")
              .withColumn("_deleted", F.coalesce(F.col("_deleted"), F.lit(False))))
    kept = tagged.where(~F.col("_deleted")).select(*S.EXPENSE_COLUMNS)
    # New ids are checked against the stored keys, not against the joined result,
    # so the append needs no second pass through the edit and delete joins.
    inserted = add_expenses(ledger, inserts)
    new_rows = inserted.appended.select(*S.EXPENSE_COLUMNS)
    new_ledger = kept.unionByName(new_rows)

    old_part = tagged.select(
        "ledger_id", F.lit(1).alias("before"), F.col("_edited").cast("int").alias("edited"),
        F.col("_deleted").cast("int").alias("deleted"), F.lit(0).alias("inserted"),
        F.when(~F.col("_deleted"), F.col("amount")).alias("amount"))
    new_part = new_rows.select(
        "ledger_id", F.lit(0).alias("before"), F.lit(0).alias("edited"), F.lit(0).alias("deleted"),
        F.lit(1).alias("inserted"), "amount")
    summary = (old_part.unionByName(new_part).groupBy("ledger_id").agg(
        F.sum("before").cast("bigint").alias("rows_before"),
        F.sum("edited").cast("bigint").alias("edited"),
        F.sum("deleted").cast("bigint").alias("deleted"),
        F.sum("inserted").cast("bigint").alias("inserted"),
        money_sum("amount").alias("amount_after"))
        .withColumn("rows_after", F.col("rows_before") - F.col("deleted") + F.col("inserted"))
        .select("ledger_id", "rows_before", "edited", "deleted", "inserted", "rows_after", "amount_after"))
    return ChangeResult(new_ledger, summary, inserted.rejected, edit_rejects(ledger, edits))
