"""Which language a text is in, by character language models.

Each language gets an interpolated Kneser-Ney model over four-character sequences,
learned from labelled texts. A text belongs to the language whose model needs the
fewest bits per character for it. A text that even the best model finds much harder
than held-back texts of its language is rejected as none of them.

The models of all languages share sorted arrays of sequence hashes with one column of
log-probabilities per language, so one lookup scores a character in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
UNKNOWN = "und"
#: Labelled texts per language that the models learn from, and every how manieth of
#: them is held back to learn what a usual text costs.
TEXTS_PER_LANGUAGE, _HELD_BACK = 1500, 5
_letters: np.ndarray | None = None


def _letter_codes() -> np.ndarray:
    """16 bits for each letter by code point; 0 for all that is no letter."""
    global _letters
    if _letters is None:
        points = np.arange(0x110000)
        is_letter = np.fromiter((chr(point).isalpha() for point in points), bool, len(points))
        _letters = np.where(is_letter, points % 0xFFFF + 1, 0).astype(np.uint64)
    return _letters


def sequences(text: str) -> np.ndarray:
    """The hash of the four characters that end at each character of a text: letters in
    lower case, and one space for whatever lies between words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.concatenate([np.zeros(1, np.uint64), _letter_codes()[points]])
    codes = codes[1:][(codes[1:] > 0) | (codes[:-1] > 0)]
    if not codes.any():
        return np.zeros(0, np.uint64)
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint64), codes])
    hashes = np.zeros(len(codes), np.uint64)
    for at in range(ORDER):
        hashes = hashes << np.uint64(16) | padded[at:at + len(codes)]
    return hashes


def _log(values: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(values, 1e-30)).astype(np.float32)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is in the sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """``grams[n]`` and ``contexts[n]``: sorted keys, and a row of logarithms for each
    with one column per language: of the probability of the last of ``n`` characters
    after the others, and of the weight that shorter sequences have after a context."""

    languages: list[str]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    unseen: np.ndarray
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None

    def log_probabilities(self, hashes: np.ndarray, order: int = ORDER) -> np.ndarray:
        if order == 0:
            return np.broadcast_to(self.unseen, (len(hashes), len(self.languages)))
        keys, values = self.grams[order]
        at, known = _find(keys, hashes)
        result = values[at]
        if not known.all():
            rest = hashes[~known]
            shorter = self.log_probabilities(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            context_keys, weights = self.contexts[order]
            at, met = _find(context_keys, rest >> np.uint64(16))
            result[~known] = shorter + np.where(met[:, None], weights[at], 0)
        return result

    def cost(self, text: str) -> tuple[np.ndarray, int]:
        """Bits per character in each language, and the number of characters."""
        hashes = sequences(text)
        total = np.zeros(len(self.languages))
        for at in range(0, len(hashes), 1 << 18):
            total -= self.log_probabilities(hashes[at:at + (1 << 18)]).sum(axis=0, dtype=np.float64)
        return total / max(1, len(hashes)), len(hashes)


def _probabilities(counts: dict[int, tuple[np.ndarray, np.ndarray]], union: dict[int, np.ndarray],
                   contexts: dict[int, np.ndarray], alphabet: int) -> tuple[dict, dict, float]:
    """One language's probabilities of all sequences of the union and its context weights."""
    lower, unseen, grams, weights = None, 1.0 / alphabet, {}, {}
    for order in range(1, ORDER + 1):
        keys, number = counts[order]
        ones, twos = (number == 1).sum(), (number == 2).sum()
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        own_contexts, group = np.unique(keys >> np.uint64(16), return_inverse=True)
        totals = np.bincount(group, number)
        weight = discount * np.bincount(group) / totals
        at, known = _find(keys, union[order])
        context_at, met = _find(own_contexts, union[order] >> np.uint64(16))
        shorter = unseen if order == 1 else lower[_find(union[order - 1], union[order]
                                                        & np.uint64((1 << 16 * (order - 1)) - 1))[0]]
        lower = (np.where(known, np.maximum(number[at] - discount, 0) / totals[context_at], 0)
                 + np.where(met, weight[context_at], 1.0) * shorter)
        grams[order] = lower
        at, known = _find(own_contexts, contexts[order])
        weights[order] = np.where(known, weight[at], 1.0)
    return grams, weights, unseen


def fit_models(counted: pd.DataFrame) -> LanguageModels:
    """Models from how often each language has each four-character hash (columns
    ``lang``, ``hash``, ``n``)."""
    languages = sorted(counted["lang"].unique())
    per_language = []
    for language in languages:
        own = counted[counted["lang"] == language]
        keys, number = own["hash"].to_numpy().astype(np.int64).view(np.uint64), own["n"].to_numpy()
        order = np.argsort(keys)
        counts = {ORDER: (keys[order], number[order])}
        for shorter in range(ORDER - 1, 0, -1):
            # In how many different longer sequences it ends, not how often it occurs.
            counts[shorter] = np.unique(counts[shorter + 1][0] & np.uint64((1 << 16 * shorter) - 1),
                                        return_counts=True)
        per_language.append(counts)
    union = {n: np.unique(np.concatenate([c[n][0] for c in per_language])) for n in range(1, ORDER + 1)}
    contexts = {n: np.unique(union[n] >> np.uint64(16)) for n in union}
    alphabet = len(union[1]) + 1
    fitted = [_probabilities(counts, union, contexts, alphabet) for counts in per_language]
    return LanguageModels(
        languages,
        {n: (union[n], _log(np.stack([grams[n] for grams, _, _ in fitted], axis=1))) for n in union},
        {n: (contexts[n], _log(np.stack([weights[n] for _, weights, _ in fitted], axis=1))) for n in union},
        _log(np.array([unseen for _, _, unseen in fitted])))


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            texts.setdefault(lang, []).append(sequences(text.as_py()))
        for lang, hashes in texts.items():
            keys, number = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch({"lang": pa.array([lang] * len(keys), pa.string()),
                                   "hash": pa.array(keys.view(np.int64)), "n": pa.array(number, pa.int64())})


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels | None:
    """Models of the languages in column ``lang`` of ``labelled`` (with ``doc_id`` and
    ``text``); None if no row has both a text and a language.

    Learns from ``texts_per_language`` whole texts of each language, chosen by a hash of
    their ids, so what reaches the driver is bounded whatever the corpus's size.
    """
    spark = labelled.sparkSession
    usable = labelled.where("lang is not null and text is not null")
    # A language may have most of the corpus, so its texts are thinned out by their hash
    # to about twice the number before they are put in order. The numbers of texts are
    # broadcast: one row per language, far less than the models that follow.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 12)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    per_language = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    chosen = (usable.select("doc_id", "lang", draw.alias("draw")).join(F.broadcast(per_language), "lang")
              .where(F.col("draw") / float(1 << 52) * F.col("texts") < 2 * texts_per_language)
              .withColumn("place", place)
              .where(F.col("place") <= texts_per_language).select(F.col("doc_id").alias("_id"), "place"))
    sample = (usable.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
              .select("lang", "text", "place").checkpoint())
    counted = (sample.where(f"place % {_HELD_BACK} <> 0 or place < {_HELD_BACK * 2}").select("lang", "text")
               .mapInArrow(_count_sequences, "lang string, hash long, n long")
               .groupBy("lang", "hash").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return None
    models = fit_models(counted)
    shared = spark.sparkContext.broadcast(models)

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.cost(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch({"best": pa.array([int(np.argmin(bits)) for bits, _ in found], pa.int64()),
                                   "bits": pa.array([float(bits.min()) for bits, _ in found]),
                                   "chars": pa.array([chars for _, chars in found], pa.int64())})

    held_back = (sample.where(f"place % {_HELD_BACK} = 0").select("text")
                 .mapInArrow(costs, "best long, bits double, chars long").where("chars > 0").toPandas())
    models.usual = np.full(len(models.languages), np.inf)
    models.spread = np.zeros(len(models.languages))
    for best, own in held_back.groupby("best"):
        models.usual[best] = own["bits"].mean()
        # Short texts vary more. Twice the largest excess of the held-back texts.
        models.spread[best] = 2 * max(((own["bits"] - own["bits"].mean()) * np.sqrt(own["chars"])).max(), 1.0)
    return models


def _predict(known: LanguageModels | None, text: str | None) -> tuple[str, float, bool]:
    """The language, its score, and whether the text is rejected."""
    bits, chars = known.cost(text) if known and text else (None, 0)
    if not chars:
        return UNKNOWN, 0.0, True
    best = int(np.argmin(bits))
    score = 1.0 / np.exp2((bits[best] - bits) * min(chars, 50)).sum()
    too_hard = bits[best] > known.usual[best] + known.spread[best] / np.sqrt(chars)
    return known.languages[best], float(score), bool(too_hard)


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every row of ``docs``.

    ``lang_pred`` is the language with the fewest bits per character, ``und`` for a
    text that is NULL or has no letter (or if there are no ``models``); the first by
    name on a tie. ``score`` is its share of the probability among all languages, over
    at most 50 characters' worth of evidence; 0 for ``und``. ``rejected`` is true for
    ``und`` and for texts that no language explains. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_predict(shared.value, text.as_py()) for text in batch.column("text")]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array([x[0] for x in found], pa.string()),
                "score": pa.array([x[1] for x in found], pa.float64()), "rejected": pa.array([x[2] for x in found], pa.bool_())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(identify, "doc_id long, lang_pred string, score double, rejected boolean"))


def keep_identified(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``docs`` without the rows that :func:`identify_languages` rejects; all columns stay.

    Texts are judged row by row in the one pass that reads them, so ``doc_id`` may be NULL
    or repeated, and nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not _predict(shared.value, text.as_py())[2] for text in batch.column("text")], pa.bool_()))
    return docs.mapInArrow(keep, docs.schema)
