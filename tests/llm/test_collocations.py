"""Collocations against counting every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlake.llm import collocations
from tests.llm.builders import odd_documents, prose

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(0x41, 0x5B)})


def counted(rows):
    counts, totals = defaultdict(Counter), Counter()
    for row in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row["text"] or "").translate(LOWER)):
            words, lang = re.findall(r"[^\x20\x09]+", piece), row["lang"] or "und"
            totals[lang] += len(words)
            counts[lang].update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    return counts, totals


def strongest(rows, least, most):
    counts, totals = counted(rows)
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if a >= least and " " in p}
        inside = {" ".join(w[i:i + k]) for p, a in phrases.items() for w in [p.split(" ")] for k in range(2, len(w))
                  for i in range(len(w) - k + 1) if 100 * a >= 80 * own[" ".join(w[i:i + k])]}
        scored = []
        for phrase in phrases.keys() - inside:
            w, a = phrase.split(" "), phrases[phrase]
            parts = [(own[" ".join(w[:k])], own[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, (l, r) = min((2000000 * a // sum(lr), k, lr) for k, lr in enumerate(parts))
            scored.append((-score, -a, phrase.encode(), phrase, l, r))
        for rank, (score, a, _, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            yield lang, rank, phrase, -a, l, r, totals[lang], -score


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i, 150).replace("kan", "kan. Kan", i % 3) for i in range(60)] + ["Is it so?\tIs it\vso, é É b b b b b b"] * 5
    odd = odd_documents(spark)
    rows = [(100 + i, text, "ab"[i % 2], None, "x", "x", "x") for i, text in enumerate(texts)]
    return odd.union(spark.createDataFrame(rows, odd.schema)).repartition(5)


@pytest.mark.parametrize("bits_per_run", [16, 0.01])  # a bit array that keeps nearly everything gives the same
def test_collocations_equal_counting_everything(monkeypatch, docs, bits_per_run):
    for name, value in (("_PART_BYTES", 50_000), ("_BLOCK_WORDS", 3000), ("_BITS_PER_RUN", bits_per_run)):
        monkeypatch.setattr(collocations, name, value)
    got = [tuple(row) for row in collocations.mine_collocations(docs, least=5, most=40).collect()]
    assert sorted(got) == sorted(strongest(docs.collect(), 5, 40)) and len(got) > 40
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_summaries_never_lose_a_frequent_key():
    pick = np.random.default_rng(1)
    stream = np.concatenate([pick.integers(0, 100_000, 30_000), np.repeat(np.arange(50), 40)]).astype(np.uint32)
    pick.shuffle(stream)
    least, keys, counts, lowered = 40, np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    capacity = len(stream) // least + 1
    for block in np.array_split(stream, 20):
        own, number = np.unique(block, return_counts=True)
        keys, counts, less = collocations.merge_summaries(np.concatenate([keys, own]), np.concatenate([counts, number]), capacity)
        lowered += less
        assert len(keys) <= capacity
    assert 0 < lowered < least
    true = dict(zip(*np.unique(stream, return_counts=True)))
    assert {key for key, n in true.items() if n >= least} <= set(keys.tolist())
    assert all(n <= true[key] <= n + lowered for key, n in zip(keys.tolist(), counts.tolist()))
