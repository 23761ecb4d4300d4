"""Whole results against plain programs that compare everything with everything, on texts
made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, line_dedup, token_files
from ledgerlake.llm.tokenizing import read_tokenizer

WORDS = [a + b for a in ("ka", "lo", "mi", "te", "su", "ra") for b in ("n", "po", "ri", "veld", "x")]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def words(pick, count):
    return [pick.choice(WORDS) for _ in range(count)]


def shingles(some):
    return Counter(tuple(some[i:i + 5]) for i in range(len(some) - 4))


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_benchmark_items_are_found_as_by_comparing_all_windows(spark):
    pick = random.Random(11)
    items = [words(pick, pick.randint(15, 60)) for _ in range(30)]
    texts = []
    for number in range(300):
        item = list(pick.choice(items))
        for _ in range(number % 4):  # up to three words changed or lost
            at = pick.randrange(len(item))
            item[at:at + 1] = pick.choice([[], ["other"]])
        texts.append(words(pick, pick.choice([0, 0, 40])) + item + words(pick, pick.choice([0, 0, 40])))
    want = set()
    for number, text in enumerate(texts):
        for item_id, item in enumerate(items):
            size = min(len(item), len(text))
            if any(similarity(text[at:at + size], item) >= 0.8 for at in range(len(text) - size + 1)):
                want.add((number, item_id))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    docs = documents(spark, [" ".join(text) for text in texts])
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert len(want) > 60 and found <= want and len(found) >= 0.98 * len(want)
    kept = {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert kept == set(range(300)) - {doc_id for doc_id, _ in found}
    assert decontamination.find_benchmark_items(docs.limit(0), benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 300


@pytest.mark.parametrize("filter_bits", [1 << 12, 1 << 27])
def test_lines_are_dropped_as_by_a_table_of_all_lines(spark, filter_bits):
    pick = random.Random(filter_bits)
    pool = [" ".join(words(pick, pick.randint(1, 5))) for _ in range(120)]
    texts = []
    for _ in range(200):
        lines = [pick.choice(pool) for _ in range(pick.randint(0, 6))] + [" ".join(words(pick, 6))]
        texts.append("\n".join(pick.choice(["", " ", "\t"]) + pick.choice([line, line.upper()]) for line in lines))
    first = {}
    for number, text in enumerate(texts):
        for line in text.split("\n"):
            first.setdefault(line.strip(" \t").lower(), number)
    want = {}
    for number, text in enumerate(texts):
        lines = text.split("\n")
        left = [line for line in lines if len(key := line.strip(" \t").lower()) < 10 or first[key] == number]
        want[number] = ("\n".join(left), len(lines), len(lines) - len(left))
    cleaned = line_dedup.drop_repeated_lines(documents(spark, texts).repartition(6), filter_bits=filter_bits)
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in cleaned.collect()} == want


def test_a_few_documents_are_read_without_the_others(spark, scratch):
    docs = spark.range(20_000).select((F.col("id") * 3).alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"))
    token_files.write_token_files(docs, scratch + "/ids", read_tokenizer(), end_id=2)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its scan
    try:
        wanted = token_files.read_documents(spark, scratch + "/ids", [3000, 30_000])
        rows = {r["doc_id"]: r["ids"] for r in wanted.collect()}
        scan = wanted._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        assert scan.metrics().apply("numOutputRows").value() <= 2000
        absent = token_files.read_documents(spark, scratch + "/ids", [3001])  # between two ids of one group of rows
        assert absent.collect() == []
        scan = absent._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        assert scan.metrics().apply("numOutputRows").value() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    whole = token_files.read_token_files(spark, scratch + "/ids").where("doc_id % 27000 = 3000")
    assert rows == {r["doc_id"]: r["ids"] for r in whole.collect() if r["doc_id"] in rows} and len(rows) == 2
