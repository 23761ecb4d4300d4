"""How document filters act together: what each order of them keeps, removes and repeats.

Every filter has a table of the ids that fail it. Which documents survive some filters
doesn't depend on their order, so each set of filters is applied once: a left-anti join
removes all ids in the tables of the set. What one more filter removes, how much of it was
gone already, and how many labelled documents it costs are differences between the
survivors of two sets. Labelled documents come from left-semi joins with the labels.

The tables hold nothing but ids and are written once; Spark shuffles each of them by id once
for all joins, and only counts leave them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, permutations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bytewords import utf8_texts
from ledgerlake.session import shared_dir

#: Under so many words; fewer distinct words, or more capitals, than so many of a hundred.
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 50, 65, 5
_SYMBOLS = re.compile(rb"[#$%&*|]")
_CAPITALS, _CONTINUATION = bytes(range(0x41, 0x5B)), bytes(range(0x80, 0xC0))
_SPACE, _BLOCK = re.compile(rb"[\x20\x09-\x0D]"), 1 << 20
_ALL = "all"


def _words(text: bytes) -> tuple[int, int]:
    """Words and distinct words, gone through in blocks."""
    number, seen, at = 0, set(), 0
    while at < len(text):
        space = _SPACE.search(text, at + _BLOCK)
        end = space.start() if space else len(text)
        words = text[at:end].split()
        number += len(words)
        seen.update(words)
        at = end
    return number, len(seen)


def text_failures(text: bytes) -> list[bool]:
    """Whether a text is too short, too repetitive, too loud, or holds a symbol."""
    words, distinct = _words(text)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    points = len(text.translate(None, _CONTINUATION))
    return [words < MIN_WORDS, 100 * distinct < MIN_DISTINCT * words, 100 * capitals > MAX_CAPITALS * points,
            _SYMBOLS.search(text) is not None]


def judge_documents(docs: DataFrame) -> DataFrame:
    """``id`` (one per row), ``doc_id``, ``part`` (the source), ``fails`` (of the first four
    filters) and ``digest`` of the text for every row of ``docs``."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            fails, digests = [], []
            for text in utf8_texts(batch.column("text")):
                fails.append(text_failures(text))
                digests.append(hashlib.blake2b(text, digest_size=16).digest())
            ids = pa.array(range(next_id, next_id + len(fails)), pa.int64())
            next_id += len(fails)
            yield pa.record_batch({"id": ids, "doc_id": batch.column("doc_id"), "part": batch.column("part"),
                                   "fails": pa.array(fails, pa.list_(pa.bool_())), "digest": pa.array(digests, pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
    return texts.mapInArrow(judge, "id long, doc_id long, part string, fails array<boolean>, digest binary")


def _later_copies(judged: DataFrame) -> DataFrame:
    """Rows whose text a smaller ``doc_id`` has too. Rows without a ``doc_id`` never are."""
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return judged.where("doc_id is not null").join(first, ["digest", "doc_id"], "left_anti")


def survivors(members: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """For each set of filters (``filters``, their letters in order), ``part`` and ``measure``
    the number ``n`` of ``members`` that fail none of them; zeros are left out."""
    counts = []
    for size in range(len(failing) + 1):
        for chosen in combinations(sorted(failing), size):
            left = reduce(lambda rows, name: rows.join(failing[name], "id", "left_anti"), chosen, members)
            counts.append(left.groupBy("part", "measure").agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit("".join(chosen)).alias("filters"), "part", "measure", "n"))
    return reduce(DataFrame.union, counts)


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame], labelled: dict[str, DataFrame]) -> DataFrame:
    """What each filter does at each step of each order, by part of the corpus.

    ``rows`` has an ``id`` for each document and its ``part``; ``failing`` the ids that fail
    each filter, by a letter; ``labelled`` the ids with each label. Returns ``part``,
    ``filter_order``, ``step`` (from 1), ``kept`` after it, ``removed`` by it, ``redundant``
    (failing it, but removed earlier), ``unique_fails`` (failing nothing else), ``<label>_lost``
    for each label, and ``shapley``: what the filter removes, summed over all orders.
    """
    shared_dir(rows.sparkSession)
    measures = [rows.select("id", "part", F.lit(_ALL).alias("measure"))]
    for label, ids in labelled.items():
        measures.append(rows.join(ids, "id", "left_semi").select("id", "part", F.lit(label).alias("measure")))
    members = reduce(DataFrame.union, measures).checkpoint()
    failing = {name: ids.select("id").checkpoint() for name, ids in failing.items()}
    entry = F.struct(F.concat_ws(":", "measure", "filters"), "n")  # one per measure and set of filters
    by_part = (survivors(members, failing).groupBy("part").agg(F.map_from_entries(F.collect_list(entry)).alias("left"))
               .checkpoint())

    def left(filters: Column, measure: str = _ALL) -> Column:
        in_order = F.array_join(F.array_sort(F.split(filters, "")), "")
        return F.coalesce(F.try_element_at("left", F.concat(F.lit(f"{measure}:"), in_order)), F.lit(0))

    every = "".join(sorted(failing))
    order, step, letter = F.col("filter_order"), F.col("step"), F.col("letter")
    before, after = F.substring(order, F.lit(1), step - 1), F.substring(order, F.lit(1), step)
    removed = left(before) - left(after)
    steps = (by_part.withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(every)])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(every)))))
             .withColumn("letter", F.substring(order, step, F.lit(1))))
    audited = steps.select(
        "part", "filter_order", "step", "letter", left(after).alias("kept"), removed.alias("removed"),
        (left(F.lit("")) - left(letter) - removed).alias("redundant"),
        (left(F.replace(F.lit(every), letter, F.lit(""))) - left(F.lit(every))).alias("unique_fails"),
        *[(left(before, label) - left(after, label)).alias(f"{label}_lost") for label in labelled])
    totals = audited.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return audited.join(totals, ["part", "letter"]).drop("letter")


def audit_document_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_filters` of five filters over ``docs``, by source.

    A: under 50 words. B: fewer than 65 % distinct words. C: more than 5 % capitals A-Z.
    D: any of ``#$%&*|``. E: the text of a smaller ``doc_id``. ``labels`` has ``doc_id``,
    ``quality`` (1 is good) and ``toxic``. A NULL text is empty, a NULL source is ''.
    Repeated rows count one by one; rows without a ``doc_id`` have no label and never fail
    E. Other columns are ignored; no rows give no rows.
    """
    shared_dir(docs.sparkSession)
    judged = judge_documents(docs).checkpoint()
    failing = {letter: judged.where(F.col("fails")[at]) for at, letter in enumerate("ABCD")}
    failing["E"] = _later_copies(judged)
    labelled = {name: judged.join(labels.where(is_labelled), "doc_id", "left_semi").select("id")
                for name, is_labelled in (("good", "quality = 1"), ("toxic", "toxic = 1"))}
    return audit_filters(judged, failing, labelled)
