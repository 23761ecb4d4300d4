"""The audit of filters against going through every order document by document."""

import re
from collections import defaultdict
from itertools import permutations

import pytest

from ledgerlake.llm import filter_audit
from tests.llm.builders import odd_documents, prose


def failures(doc_id, text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
             "E": doc_id is not None and first[text] < doc_id}
    return {letter for letter, fails in found.items() if fails}


def every_order(docs, labels):
    first = {}
    for row in docs:
        if row["doc_id"] is not None:
            first[row["text"] or ""] = min(first.get(row["text"] or "", row["doc_id"]), row["doc_id"])
    parts = defaultdict(list)
    for row in docs:
        parts[row["source"] or ""].append((failures(row["doc_id"], row["text"] or "", first), labels.get(row["doc_id"], (0, 0))))
    want = {}
    for part, own in parts.items():
        sums = defaultdict(int)
        for order in permutations("ABCDE"):
            for at, letter in enumerate(order):
                before = set(order[:at])
                removed = [label for fails, label in own if letter in fails and not fails & before]
                sums[letter] += len(removed)
                want[part, "".join(order), at + 1] = [
                    sum(not fails & {*before, letter} for fails, _ in own), len(removed),
                    sum(letter in fails and bool(fails & before) for fails, _ in own), sum(fails == {letter} for fails, _ in own),
                    sum(good for good, _ in removed), sum(toxic for _, toxic in removed)]
        for (owner, order, step), row in want.items():
            if owner == part:
                row.append(sums[order[step - 1]])
    return want


@pytest.fixture(scope="module")
def mixed(spark):
    wide = [" ".join(f"w{i}{k}" for k in range(60)) for i in range(4)]
    texts = [*wide, wide[0], wide[0], wide[1] + " #", wide[2].upper(), prose(3), prose(3), "short", "SHORT | OK", wide[1] + " #"]
    rows = [(20 + i, text, None, "st"[i % 2], "x", "x", "x") for i, text in enumerate(texts)]
    docs = odd_documents(spark)
    return docs.union(spark.createDataFrame(rows, docs.schema))


def test_audit_equals_every_order_by_hand(spark, mixed):
    labels = {20: (1, 0), 24: (1, 1), 27: (0, 1), 30: (1, 0), 5: (1, 0), 31: (0, 1)}
    table = spark.createDataFrame([(i, *label) for i, label in labels.items()] + [(None, 1, 1), (20, 1, 0)],
                                  "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_document_filters(mixed, table).collect()
    got = {(r["part"], r["filter_order"], r["step"]): [
        r[name] for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")] for r in rows}
    assert len(rows) == len(got) and got == every_order(mixed.collect(), labels)


def test_audit_of_nothing(spark, mixed):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_document_filters(mixed.limit(0), labels).count() == 0
    assert filter_audit.audit_document_filters(mixed, labels).where("good_lost + toxic_lost > 0").count() == 0


def test_words_are_counted_across_blocks(monkeypatch):
    monkeypatch.setattr(filter_audit, "_BLOCK", 7)
    text = b"one two\tthree  one\n\x0btwo four " * 9
    assert filter_audit._words(text) == (54, 4) and filter_audit._words(b"") == (0, 0)
