"""Corpus operators on small made-up tables, against brute force or exact round trips."""

import os
import random
import re
import zlib
from array import array
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlake.llm import (decontamination, language_id, line_dedup, mixing, pseudonyms, quality_classifier,
                            quality_rules, simhash, token_counts, token_files, tokenizing)
from ledgerlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, root string, row string, size string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tera", "su") for b in ("n", "po", "ri", "veld", "x", "zu")]


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words)).capitalize() + "."


def table(spark, texts, **columns):
    """Documents numbered from 0, with extra columns named like the operators' own."""
    rows = [(i, text, columns.get("lang"), (columns.get("sources") or [None] * len(texts))[i], "x", "x", "x")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in every column, empty and blank texts, one very long text, repeated rows."""
    long_text = "\n".join(prose(i, 200) for i in range(200))
    rows = [(1, None, None, None), (2, "", "a", "s"), (3, " \t\n ", "a", "s"), (None, prose(1), "a", None),
            (4, long_text, "a", "s"), (5, prose(2), None, "t"), (5, prose(2), None, "t"), (None, None, None, None)]
    return spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def definition():
    return tokenizing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def near(prints, max_bits):
    """Component of each fingerprint by comparing all pairs."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= max_bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_similar_prints_find_every_link(spark, max_bits):
    pick = random.Random(max_bits)
    prints = {pick.getrandbits(62) for _ in range(60)}
    for start in list(prints)[:20]:  # chains of near copies
        for _ in range(4):
            start ^= 1 << pick.randrange(62)
            prints.add(start)
            start ^= 1 << pick.randrange(62)
            prints.add(start)
    crowd = pick.getrandbits(62)  # a family too large for pairs
    prints |= {crowd ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(20, 32)}
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    found = {r["node"]: r["root"] for r in connected_components(simhash.similar_prints(df, max_bits)).collect()}
    assert {p: found.get(p, p) for p in prints} == near(prints, max_bits)


def test_fingerprint_counts_bits_of_shingles():
    text = "One two  THREE é x one two three"
    words = ["one", "two", "three", "é x", "one", "two", "three"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    want = sum((sum(h >> bit & 1 for h in hashes) * 2 > 5) << bit for bit in range(64))
    assert simhash.fingerprint(text.encode(), 3) % (1 << 64) == want
    assert simhash.fingerprint(b"Two words", 3) % (1 << 64) == (
        sum((xxhash.xxh64_intdigest("two words", 42) >> bit & 1) << bit for bit in range(64)))
    assert simhash.fingerprint(b" \n", 3) == 0


def test_near_duplicates_of_odd_rows(spark, odd):
    rows = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicates(odd).collect()}
    assert {rows[i, "0" * 16] for i in (1, 2, 3, None)} == {1}
    kept = Counter(r["doc_id"] for r in simhash.drop_near_duplicates(odd).collect())
    assert kept == Counter([1, 4, 5, None, None])
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(links).where("root = 1").count() == 299


def test_mix_meets_its_targets(spark):
    pick = random.Random(3)
    sources = ["a"] * 300 + ["b"] * 40 + ["c"] * 30 + [None] * 30
    docs = table(spark, [prose(i, pick.randint(1, 200)) for i in range(400)], sources=sources)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 400 and all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sorted(mixing.mix_sources(docs.repartition(7)).collect()) == sorted(rows)
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        entry = by_source.setdefault(sources[r["doc_id"]], [r["source_size"], r["target"], 0])
        entry[2] += r["taken"]
    assert sum(target for _, target, _ in by_source.values()) == pytest.approx(total)
    assert by_source["b"][1] == pytest.approx(3 * by_source["b"][0])  # as much as it can give
    for _, target, taken in by_source.values():
        assert taken == pytest.approx(target, rel=0.02)


def test_documents_are_included_by_their_chance(spark):
    # One source of 1.5 times its size: every document once for certain, and half of the words again.
    sizes = [10, 20, 40, 80] * 60
    docs = table(spark, [prose(i, size) for i, size in enumerate(sizes)], sources=["a"] * 240)
    mean = sum(sizes) / len(sizes)
    length = {size: size / (size + mean) for size in set(sizes)}
    mean_length = sum(size * length[size] for size in sizes) / sum(sizes)
    again = Counter()
    for seed in range(6):
        for r in mixing.mix_sources(docs, share=1.5, seed=seed).collect():
            assert r["copies"] in (1, 2)
            again[r["size"]] += r["copies"] - 1
    for size in length:
        assert again[size] / 360 == pytest.approx(0.5 + 0.5 * (length[size] - mean_length), abs=0.08)


def test_mix_of_odd_rows(spark, odd):
    assert mixing.mix_sources(odd).count() == odd.count()
    assert mixing.mix_sources(odd.limit(0)).count() == 0
    assert mixing.take_mix(odd).columns == odd.columns


def test_repeated_lines_stay_in_the_first_document(spark, odd):
    line = prose(9, 12)
    docs = table(spark, [f"{line}\nown text here one\n{line}", f"  {line.upper()}\t\nshort\nown text two", "short\n\n", None])
    for bits in (1 << 27, 1 << 10):  # a filter that suspects everything gives the same result
        got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"])
               for r in line_dedup.drop_repeated_lines(docs, filter_bits=bits).collect()}
        assert got == {0: (f"{line}\nown text here one\n{line}", 3, 0), 1: ("short\nown text two", 3, 1),
                       2: ("short\n\n", 3, 0), 3: ("", 1, 0)}
    assert line_dedup.drop_repeated_lines(odd).agg(F.sum("n_dropped")).first()[0] == 0
    assert line_dedup.drop_repeated_lines(odd.limit(0)).count() == 0


def repeated(words):
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    return len({i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)})


def test_quality_rules_measure_and_clean(spark, odd):
    loop = "one two three four five six " * 3
    texts = [prose(1), loop, prose(2) + "\nHome | About | News | Mail | Help\n" + prose(3) + "\n" + prose(3),
             "a | b | c | d | e | f | g | h | i | j | k", "Too short.", "a b c d a b c d a b c d e f g h i j k l m."]
    rows = quality_rules.clean_by_rules(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["n_repeat_words"] for r in rows] == [repeated(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts]
    assert [r["kept"] for r in rows] == [True, False, False, False, False, False]
    assert rows[2]["text"] == "\n".join([prose(2), prose(3), prose(3)]) and rows[2]["n_dup_lines"] == 1
    assert rows[3]["n_symbols"] == 10 and not rows[3]["base_failed"]
    empty = quality_rules.clean_by_rules(odd).where("doc_id = 1").first()
    assert (empty["n_words"], empty["base_failed"], empty["kept"]) == (0, True, False)
    assert quality_rules.clean_by_rules(odd.limit(0)).count() == 0


def test_an_article_may_mention_a_notice(spark):
    article = " ".join([prose(1), prose(2), "Their privacy policy was praised.", prose(3)])
    texts = [article, prose(1) + "\nRead our privacy policy. All rights reserved.\n" + prose(2), "Thanks. " + "Click here to read on and on. " * 2]
    rows = quality_rules.clean_by_rules(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [article, prose(1) + "\n" + prose(2), ""]
    assert [r["kept"] for r in rows] == [True, True, False]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_the_format_and_the_links(spark, odd):
    # made-up personal data
    values = ["4111 1111 1111 1111", "10.0.0.254", "2024-02-29", "31/12/1999", "jo.lee7@mail.example.com", "+1 (017) 555-7713"]
    kept = ["4111111111111112", "300.1.1.1", "2023-02-29", "version 3.11", "1234"]
    docs = table(spark, [f"See {v}, {v}!" for v in values] + [f"See {v}." for v in kept])
    rows = pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()
    for value, row in zip(values, rows):
        first, second = re.fullmatch(r"See (.*), (.*)!", row["text"]).groups()
        assert first == second != value and row["n_replaced"] == 2
        assert re.sub(r"[a-z]", "a", re.sub(r"\d", "9", first)).startswith(
            re.sub(r"[a-z]", "a", re.sub(r"\d", "9", value))) or "." in value
    assert luhn(re.sub(r"\D", "", rows[0]["text"])[:16])
    assert [r["text"] for r in rows[len(values):]] == [f"See {v}." for v in kept]
    assert pseudonyms.pseudonymise(odd, "key").agg(F.sum("n_replaced")).first()[0] == 0


def test_card_numbers_are_found_beside_other_numbers(spark):
    # made-up card numbers
    card, other = "4111 1111 1111 1111", "3782 822463 10005"
    texts = ["{} 123", "{} 12/27", "12 {}", "1234 5678 {} 99", "{} 2024-02-30", "{} {}", "{}-month"]
    docs = table(spark, [t.replace("{}", c) for c in (card, other) for t in texts] + ["6200 0000 0000 0000 003"])
    rows = pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()
    for i, old in enumerate((card, other)):
        new = rows[i * len(texts)]["text"][:len(old)]
        assert new != old and luhn(re.sub(r"\D", "", new))
        own = rows[i * len(texts):(i + 1) * len(texts)]
        assert [r["text"] for r in own] == [t.replace("{}", new) for t in texts]
        assert [r["n_replaced"] for r in own] == [t.count("{}") for t in texts]
    assert luhn("6200000000000000003") == (rows[-1]["n_replaced"] == 1)
    dated = pseudonyms.pseudonymise(table(spark, [f"{card} 2024-02-29", f"{card} 31/12/1999", f"{card} 10.0.0.254"]), "key")
    assert [r["n_replaced"] for r in dated.collect()] == [2, 2, 2]


def test_secrets_in_capitals_are_replaced(spark):
    secret = "9233a8ec" * 5  # made up
    texts = [secret, secret.upper(), secret[:20] + secret[20:].upper()]
    small, capitals, mixed = [r["text"] for r in pseudonyms.pseudonymise(table(spark, texts), "key").orderBy("doc_id").collect()]
    assert small != secret and re.fullmatch("[0-9a-f]{40}", small)
    assert capitals == mixed == small.upper()


def test_national_phone_numbers_are_replaced(spark):
    # made-up phone numbers
    phones = ["(017) 555-7713", "017-555-7713", "017.555.7713", "415-555-2670", "1-800-555-0199", "(11) 91234-5678",
              "01 23 45 67 89", "(030) 1234567"]
    kept = ["01.02.2024 12:30", "45 (1999) 345-367", "0.123 0.456 0.789", "12 34 56", "1990-1995", "978-3-16-148410-0"]
    docs = table(spark, [f"Call {p} 123, {p}." for p in phones] + [f"See {k}." for k in kept])
    rows = pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()
    for phone, row in zip(phones, rows):
        first, second = re.fullmatch(r"Call (.*) 123, (.*)\.", row["text"]).groups()
        assert first == second != phone and re.sub(r"\d", "9", first) == re.sub(r"\d", "9", phone)
        assert row["n_replaced"] == 2
    assert [r["text"] for r in rows[len(phones):]] == [f"See {k}." for k in kept]


def test_notations_of_one_value_stay_linked(spark):
    # made-up phone numbers and addresses
    texts = ["017-555-7713", "(017) 555-7713", "017.555.7713", "Jo.Lee@x.com", "jo.lee@x.com"]
    new = [r["text"] for r in pseudonyms.pseudonymise(table(spark, texts), "key").orderBy("doc_id").collect()]
    assert len({re.sub(r"\D", "", text) for text in new[:3]}) == 1 and new[0] != texts[0] and new[3] == new[4]


def test_long_and_harmless_texts_are_safe(spark):
    # made-up address and secret
    address, secret = "a@b" + ".c" * 50_000, "9a" * 100
    digits = " ".join(str(i * i % 10) for i in range(3000))
    docs = table(spark, [address, secret, digits]).withColumn("_result", F.lit(1))
    rows = pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()
    assert [r["n_replaced"] for r in rows] == [1, 1, 0] and rows[2]["text"] == digits and rows[0]["_result"] == 1
    assert pseudonyms.pseudonymise(docs.limit(0), "key").count() == 0


def test_numbers_and_texts_are_permuted(spark):
    numbers = spark.range(21 * 10).select(pseudonyms.permuted_number(F.col("id"), 21, 10, "k").alias("n"))
    assert sorted(r["n"] for r in numbers.collect()) == list(range(210))
    texts = spark.range(1000).select(pseudonyms.permuted_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("t"))
    assert texts.distinct().count() == 1000


def test_token_ids_equal_the_library(spark, odd, definition, scratch):
    from tokenizers import Tokenizer
    tokenizer, pick = Tokenizer.from_str(definition), random.Random(5)
    parts = ["a", " ", "\n", "é", "'s", ".", "1", "\t", "<|endoftext|>", "Z", " ", "漢", "-", "word"]
    texts = ["", *("".join(pick.choice(parts) for _ in range(30)) for _ in range(300)), prose(1), None]
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    docs = table(spark, texts)
    for _ in range(2):  # the second run finds every count in the cache
        counts = token_counts.count_tokens(docs, definition, f"{scratch}/cache", limit=20).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in counts} == {
            i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 20) for i, t in enumerate(texts)}
        assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for t in texts})
    token_files.write_token_files(docs.repartition(5), f"{scratch}/ids", definition, end_id=2)
    rows = token_files.token_index(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    start = 0
    for row, own in zip(rows, ids, strict=True):
        data = array("I", [*own, 2])
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(data), zlib.crc32(data.tobytes()))
        start += len(data)
    token_files.write_token_files(odd, f"{scratch}/odd", definition, end_id=2)
    assert token_files.token_index(spark, f"{scratch}/odd").count() == odd.count()
    assert token_counts.count_tokens(odd, definition, f"{scratch}/cache").count() == odd.count()


def test_languages_are_told_apart(spark, odd):
    def sentence(seed, alphabet):
        pick = random.Random(seed)
        return " ".join("".join(pick.choice(alphabet) for _ in range(5)) for _ in range(20))
    a = table(spark, [sentence(i, "aeioklmn") for i in range(60)], lang="a")
    b = table(spark, [sentence(i, "aeuyrstv") for i in range(60)], lang="b")
    models = language_id.learn_languages(a.union(b))
    new = table(spark, [sentence(99, "aeioklmn"), sentence(98, "aeuyrstv"), "123 !", None, "漢字かな交じり文です" * 5])
    rows = language_id.identify_languages(new, models).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:4]] == ["a", "b", "und", "und"]
    assert [r["rejected"] for r in rows] == [False, False, True, True, True]
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert language_id.identify_languages(odd, models).count() == odd.count()
    assert language_id.learn_languages(odd.limit(0)) is None
    assert language_id.identify_languages(odd, None).where("lang_pred = 'und'").count() == odd.count()


def test_quality_is_learned(spark, odd):
    texts = [prose(i) if i % 3 else prose(i).upper().replace(" ", "!! ") for i in range(300)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = quality_classifier.learn_quality(docs, labels.where("doc_id < 200"))
    rows = quality_classifier.score_quality(docs, model).where("doc_id >= 200").collect()
    assert all(r["predicted"] == int(r["doc_id"] % 3 > 0) and 0 <= r["score"] <= 1 for r in rows)
    assert quality_classifier.score_quality(odd, model).where("score is null").count() == 0
    nothing = quality_classifier.learn_quality(docs, labels.limit(0))
    assert quality_classifier.score_quality(docs, nothing).first()["score"] == 0.5


def test_benchmark_items_are_found(spark, odd):
    items = [prose(1000 + i, 20 + i) for i in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    changed = items[3].split(" ")
    changed[-1] = "other"
    texts = [prose(1, 80), prose(2, 50) + " " + items[0].upper() + "\n" + prose(3), items[1], " ".join(changed),
             items[2][:40], prose(4) + items[5] + " " + items[6]]
    found = decontamination.find_benchmark_items(table(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 1), (3, 3), (5, 5), (5, 6)}
    assert next(r for r in found if r["doc_id"] == 1)["start_word"] == 50
    assert decontamination.drop_contaminated(odd, benchmark).count() == odd.count()
    assert decontamination.find_benchmark_items(odd, benchmark.limit(0)).count() == 0


def test_documents_shorter_than_an_item_are_found(spark):
    items = [prose(2000 + i, 38) for i in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    words = items[4].split(" ")
    texts = [" ".join(words[:-1]), " ".join(words[1:]), " ".join(words[:35]), " ".join(words[:20]), " ".join(words[:3])]
    found = decontamination.find_benchmark_items(table(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start_word"], r["n_words"]) for r in found} == {
        (0, 4, 0, 37), (1, 4, 0, 37), (2, 4, 0, 35)}
    assert {r["doc_id"]: r["similarity"] for r in found} == pytest.approx({0: 33 / 34, 1: 33 / 34, 2: 31 / 34})


def test_reading_token_files_frees_the_encoders():
    tokenizing.encoder(tokenizing.read_tokenizer())
    assert tokenizing._encoders
    assert list(token_files._checksums(iter([]))) == []
    assert not tokenizing._encoders
