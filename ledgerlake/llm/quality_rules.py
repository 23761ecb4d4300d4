"""Rule-based cleaning of texts, line by line, in built-in functions only.

Lines go first: one fails if it has no sentence, is a row of links or cells, or is
mostly a known piece of boilerplate. The failed lines are removed, and a document that loses
too much of its text that way is rejected. Documents that are too short or repeat
themselves too much are rejected whatever their lines are like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.letting import let

_SPACE = r"\x20\x09-\x0D"
_WINDOW = 5

#: A sentence mark at the end of a word, maybe within quotes or brackets.
SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*(\s|$)"""
#: Where one sentence of a line ends and the next begins.
SENTENCE_GAP = r"""(?<=[.!?…]["'”’»)\]]{0,3})\s+|(?<=[。！？])"""
#: Four or more cells, or three steps of a path, in one line.
NAVIGATION = r"(\|[^|\n]*){4}| [>»›] [^>»›\n]+ [>»›] |^\s*(home|menu|log ?in|sign (in|up)|next|previous|skip to \w+)\s*$"
#: Notices that pages repeat under texts by many authors.
BOILERPLATE = (r"all rights reserved|terms (of|and) (use|service|conditions)|privacy policy|cookie (policy|settings)"
               r"|uses? cookies|enable javascript|javascript (is|must be) |lorem ipsum|subscribe to our|click here to"
               r"|^\s*(\(c\)|©|copyright )|licensed under |general public license")
#: Symbols that stand for markup or noise rather than text.
SYMBOLS = r"#*$%&|<>"


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space, as an array."""
    trimmed = F.regexp_replace(text, f"^[{_SPACE}]+|[{_SPACE}]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{_SPACE}]+"))


def _covered_by(places: Column) -> Column:
    """How many words windows at the ascending ``places`` cover together."""
    return F.aggregate(
        F.transform(places, lambda at, i: F.least(
            F.coalesce(F.get(places, i + 1) - at, F.lit(_WINDOW)), F.lit(_WINDOW)).cast("long")),
        F.lit(0).cast("long"), lambda total, covered: total + covered)


def _repeated_places(windows: Column) -> Column:
    """Places, ascending, of the hashes that the array holds more than once."""
    return let(
        F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at")))),
        lambda by_hash: F.sort_array(F.transform(F.filter(
            by_hash, lambda one, i: (F.get(by_hash, i - 1)["window"] == one["window"])
            | (F.get(by_hash, i + 1)["window"] == one["window"])), lambda one: one["at"])))


def repeated_words(words: Column) -> Column:
    """Number of words in runs of five words that the array holds at least twice."""
    windows = F.when(F.size(words) < _WINDOW + 1, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW),
        lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(_WINDOW)])))
    return let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
        .otherwise(let(_repeated_places(hashes), _covered_by)))


def _visible_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[{_SPACE}]+", ""))


def _is_notice(line: Column) -> Column:
    """Whether sentences with a boilerplate phrase make up half of the line or more."""
    def has_phrase(text: Column) -> Column:
        return text.rlike(f"(?i){BOILERPLATE}")

    notices = F.filter(F.split(line, SENTENCE_GAP), has_phrase)
    return has_phrase(line) & (_visible_chars(F.array_join(notices, "")) * 2 >= _visible_chars(line))


def _good_line(line: Column) -> Column:
    return line.rlike(SENTENCE_END) & ~line.rlike(f"(?i){NAVIGATION}") & ~_is_notice(line)


def clean_by_rules(docs: DataFrame, min_words: int = 10, max_repeated: float = 0.2,
                   min_kept: float = 0.5, max_symbols: float = 0.5) -> DataFrame:
    """Measure every row of ``docs`` and decide whether to keep it.

    Returns ``doc_id``; ``n_words``; ``word_chars`` (characters in words);
    ``n_symbols`` (characters ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that
    equal an earlier one); ``n_repeat_words`` (words in five-word runs found at least
    twice); ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated`` of them repeated); ``kept``; and ``text``, the text without
    failed lines. A document is kept if it passes the base rules, its good lines hold
    at least ``min_kept`` of the characters of its words, and it has at most
    ``max_symbols`` symbols per word. A NULL text has no words, so it fails.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    measured = docs.select(
        "doc_id", text.alias("text"),
        _visible_chars(text).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines)))
        .cast("long").alias("n_dup_lines"),
        let(words_of(text), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"))).alias("words"),
        F.array_join(F.filter(F.split(text, "\n"), _good_line), "\n").alias("clean"))
    n_words, n_repeat = F.col("words.n_words"), F.col("words.n_repeat_words")
    base_failed = (n_words < min_words) | (n_repeat > n_words * F.lit(max_repeated).cast("decimal(10,6)"))
    passed = ((_visible_chars(F.col("clean")) >= F.col("word_chars") * min_kept)
              & (F.col("n_symbols") <= n_words * max_symbols))
    return measured.select(
        "doc_id", n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        n_repeat.alias("n_repeat_words"), base_failed.alias("base_failed"),
        (~base_failed & passed).alias("kept"), F.col("clean").alias("text"))
