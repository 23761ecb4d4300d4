"""Packing: an exact round trip, and hardly a sequence more than needed."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerlake.llm import packing
from ledgerlake.llm.tokenizing import read_tokenizer
from ledgerlake.llm.word_tokenizing import WordEncoder
from tests.llm.builders import odd_documents, prose


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encoded(definition, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_word_ids_equal_the_library(definition):
    pick = random.Random(7)
    parts = ["a", " ", "\n", "é", "'s", "'", ".", "1", "\t", "<|endoftext|>", "<|ENDOFTEXT|>", "Z", "漢", "-", "word", "İ", "Σ", "ß",
             "́", "Ñ", "½", "_", "DON'T", "’", " ", "Ж", "ǅ", "\r", "²", "..", "…", ","]
    texts = ["", *("".join(pick.choice(parts) for _ in range(12)) for _ in range(3000)), prose(1)]
    encoder = WordEncoder(definition)
    assert [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts] == encoded(definition, texts)


def test_texts_encoded_together_look_up_each_word_once(definition, monkeypatch):
    class Counting(WordEncoder):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    texts = ["", "One two\ntwo, three.", " ", "<|endoftext|> a Σ", *["two three two"] * 50, "x " * 300]
    encoder = Counting(definition)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts)] == encoded(definition, texts)
    assert encoder.looked_up < 30
    monkeypatch.setattr("ledgerlake.llm.word_tokenizing._BLOCK_LENGTH", 20)  # several blocks, and a text beyond one
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts)] == encoded(definition, texts)
    assert list(encoder.encode_all([])) == [] and list(encoder.encode_all([""])) == [b""]


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packed_documents_can_be_put_back(spark, definition, scratch, capacity):
    docs = odd_documents(spark).repartition(3)
    places = packing.pack_documents(docs, definition, f"{scratch}/ids", end_id=0, capacity=capacity)
    pieces = packing.read_pieces(spark, f"{scratch}/ids")
    sequences = {r["sequence_id"]: r["ids"] for r in packing.packed_sequences(pieces, places).collect()}
    assert max(map(len, sequences.values())) <= capacity
    whole = defaultdict(list)
    for r in places.orderBy("doc_id", "piece", "start").collect():
        ids = sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert len(ids) == r["length"] and r["start"] == r["piece"] * capacity
        whole[r["piece_id"] >> 33, r["doc_id"]].append(ids)
    total = sum(map(len, sequences.values()))
    assert total == places.agg({"length": "sum"}).first()[0]  # no gap and nothing twice
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id in (1, 4, 7)").collect()}
    for doc_id, text in texts.items():
        [ids] = [sum(own, []) for (_, owner), own in whole.items() if owner == doc_id]
        assert ids == encoded(definition, [text])[0] + [0]
    assert places.select("doc_id").where("piece = 0").count() == docs.count()


def test_nothing_is_packed_into_nothing(spark, definition, scratch):
    assert packing.pack_documents(odd_documents(spark).limit(0), definition, f"{scratch}/ids").count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_a_plan_places_everything_in_nearly_as_few_sequences_as_possible(seed):
    pick, capacity = np.random.default_rng(seed), 256
    sizes = pick.integers(1, (40, 120, 257, 257)[seed], 6000)
    histogram = np.bincount(sizes, minlength=capacity + 1)
    plan = packing.plan_packing(histogram)
    placed, used = np.zeros(capacity + 1, int), defaultdict(list)
    for size, count, first, offset, each in zip(plan.size, plan.count, plan.first, plan.offset, plan.each):
        placed[size] += count
        for k in range(count):
            used[first + k // each].append((offset + k % each * size, size))
    assert (placed == histogram).all() and len(used) == plan.n_sequences
    for own in used.values():
        ends = np.cumsum([size for _, size in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert plan.n_sequences <= -(-int(sizes.sum()) // capacity) * 1.01 + 1


def test_fitted_repeats_meet_a_histogram_made_of_patterns():
    patterns = packing.exact_patterns(np.array([100, 60, 40, 28]), 128)
    assert {tuple(p) for p in patterns.tolist()} == {(100, 28, 0), (60, 40, 28)}
    histogram = np.zeros(129)
    histogram[[100, 60, 40, 28]] = 30, 50, 50, 80
    repeats = dict(zip(map(tuple, patterns.tolist()), packing.fit_repeats(patterns, histogram)))
    assert repeats == pytest.approx({(100, 28, 0): 30, (60, 40, 28): 50}, abs=0.01)
