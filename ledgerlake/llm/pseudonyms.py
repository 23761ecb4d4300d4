"""Replace personal data by pseudonyms of the same format, in built-in functions only.

Numbers, dates, addresses and secrets are found by pattern and checked (card numbers
by their check digit, network addresses by their range, dates by the calendar). What
passes is replaced by a keyed permutation of its own format: a date becomes another
date, a card number another valid card number, a mail address one that can't be
delivered to. The permutation is a Feistel network,
so different values never get the same pseudonym, and equal values get the same one in
every document: records stay linked without showing whom they are about. Who has the
key can compute the pseudonym of a known value; keep it secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.letting import let

_ROUNDS = 8  # even, so that both halves end where they began
_DIGITS, _HEX = "0123456789", "0123456789abcdef"
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

EMAIL = r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
#: A national number: area code in brackets or from 0 on, three groups as in North
#: America, pairs as in France, or a Brazilian mobile number. Groups of four from the
#: start on are left to card numbers.
LOCAL_PHONE = (r"(?:(?<!\w)\((?:0\d{1,4}\)[ .-]?\d{3,5}[ .-]\d{3,5}|[1-9]\d{1,2}\)[ .-]?\d{3,5}[ .-]\d{4}"
               r"|\d{2,5}\)[ .-]?\d{7,9})"
               r"|(?<![\w.,+-])(?:(?!\d{4}[ -]\d{4}[ -])0\d{1,4}[ .-](?:\d{3,4}[ .-]\d{3,4}|\d{6,8})|0\d(?:[ .-]\d\d){4}"
               r"|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|\d\d 9\d{4}-\d{4}))(?!\d)")
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
ISO_DATE = r"(?<![\d-])[12]\d{3}-\d\d-\d\d(?![\d-])"
DAY_FIRST_DATE = r"(?<![\d/])\d\d/\d\d/[12]\d{3}(?![\d/])"
#: A hexadecimal secret of 32 digits or more, in small letters or capitals.
SECRET = r"(?<![0-9a-zA-Z])[0-9a-fA-F]{32,}+(?![0-9a-zA-Z])"
#: Numbers that follow each other, with 13 digits or more; card and phone numbers are
#: looked for within.
NUMBERS = (r"(?<![\d.-])(?=\d(?:[ -]?\d){12})\d++"
           rf"(?:[ -](?!{ISO_DATE}|{DAY_FIRST_DATE}|\d+\.\d+\.\d)\d++)*+")
#: Card numbers as they are usually written, from each number on. They start with 2 to 6.
CARDS = (r"(?<!\d)(?=([2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}|[2-6]\d{12,18})(?!\d))",
         r"(?<!\d)(?=([2-6]\d{3}(?:[ -]\d{4}){3}[ -]\d{3})(?!\d))")
_ANY = "|".join([EMAIL, ISO_DATE, DAY_FIRST_DATE, ADDRESS, SECRET, PHONE, NUMBERS, LOCAL_PHONE])

#: The calendar repeats after 400 years of 189 x 773 days.
_FIRST_DAY, _HIGH_DAYS, _LOW_DAYS = "1700-01-01", 189, 773


def _random(key: str, step: Column, other_half: Column) -> Column:
    """256 keyed pseudo-random bits, as hex digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), other_half.cast("string")), 256)


def _small(random: Column, at: Column | int) -> Column:
    """The number from 0 to 65535 at a place of the pseudo-random bits."""
    return F.conv(F.substring(random, at, 4), 16, 10).cast("int")


def _turned(char: Column, by: Column, alphabets: tuple[str, ...]) -> Column:
    """A character moved along its alphabet; one of no alphabet stays."""
    result = char
    for alphabet in alphabets:
        place = F.instr(F.lit(alphabet), char)
        result = F.when(place > 0, F.substring(F.lit(alphabet), (place - 1 + by) % len(alphabet) + 1, F.lit(1))).otherwise(result)
    return result


def permuted_text(value: Column, key: str, alphabets: tuple[str, ...] = (_DIGITS, _LOWER, _UPPER)) -> Column:
    """A keyed permutation of the strings with the same kind of character in each place."""
    half = F.floor(F.length(value) / 2).cast("int")

    def turn(text: Column, random: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), lambda char, i: _turned(
            char, _small(random, i * 4 % 60 + 1), alphabets)), "")

    def swap(state: Column, step: Column) -> Column:
        turned = let(_random(key, step, state["right"]), lambda random: turn(state["left"], random))
        return F.struct(state["right"].alias("left"), turned.alias("right"))

    halves = F.struct(F.substring(value, F.lit(1), half).alias("left"),
                      F.substring(value, half + 1, F.length(value)).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), halves, swap,
                       lambda state: F.concat(state["left"], state["right"]))


def permuted_number(value: Column, high: int, low: int, key: str) -> Column:
    """A keyed permutation of the whole numbers below ``high * low``."""
    def swap(state: Column, step: Column) -> Column:
        size = F.when(step % 2 == 1, high).otherwise(low)
        random = _random(key, step, state["b"])
        moved = (state["a"] + F.conv(F.substring(random, 1, 12), 16, 10).cast("long")) % size
        return F.struct(state["b"].alias("a"), moved.alias("b"))

    halves = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), halves, swap,
                       lambda state: state["a"] * low + state["b"])


def _check_sum(digits: Column, doubled_from_end: int) -> Column:
    """Sum of the digits with every second one doubled, counted from the end."""
    weighted = F.transform(F.split(F.reverse(digits), ""), lambda digit, i: F.when(
        i % 2 == doubled_from_end, digit.cast("int") * 2 - F.when(digit.cast("int") > 4, 9).otherwise(0))
        .otherwise(digit.cast("int")))
    return F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit)


def _like(digits: Column, pattern: Column) -> Column:
    """``digits`` put in the places that ``pattern`` has digits in."""
    return F.aggregate(
        F.split(pattern, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda state, char: F.when(char.rlike("[0-9]"), F.struct(
            F.concat(state["text"], F.substring(digits, state["next"], F.lit(1))).alias("text"),
            (state["next"] + 1).alias("next"))).otherwise(F.struct(
                F.concat(state["text"], char).alias("text"), state["next"].alias("next"))),
        lambda state: state["text"])


def _card(found: Column, key: str) -> Column:
    """Another card number with a right check digit."""
    def replaced(digits: Column) -> Column:
        payload = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
        return let(payload, lambda own: _like(
            F.concat(own, ((10 - _check_sum(own, 0) % 10) % 10).cast("string")), found))
    return let(F.regexp_replace(found, "[^0-9]", ""), replaced)


def _is_card(found: Column) -> Column:
    return _check_sum(F.regexp_replace(found, "[^0-9]", ""), 1) % 10 == 0


def _phone(found: Column, key: str) -> Column:
    """Another phone number in the same notation; the digits alone decide which one."""
    return let(F.regexp_replace(found, "[^0-9]", ""), lambda digits: _like(permuted_text(digits, f"{key}|phone"), found))


def _in_numbers(found: Column, key: str) -> Column:
    """Numbers with the card and phone numbers among them replaced, and how many were.

    Until all are found, letters stand for the digits of pseudonyms, so that no later
    pattern takes them for a part of another number.
    """
    letters = "abcdefghij"

    def replace(state: Column, old: Column, new: Column) -> Column:
        times = (F.length(state["text"]) - F.length(F.replace(state["text"], old, F.lit("")))) / F.length(old)
        return F.struct(F.replace(state["text"], old, F.translate(new, _DIGITS, letters)).alias("text"),
                        (state["n"] + times.cast("int")).alias("n"))

    def search(state: Column, pattern: str) -> Column:
        values = F.filter(F.array_distinct(F.regexp_extract_all(state["text"], F.lit(pattern), 1)), _is_card)
        return F.aggregate(values, state, lambda now, value: replace(now, value, _card(value, f"{key}|card")))

    def search_phones(state: Column) -> Column:
        values = F.array_distinct(F.regexp_extract_all(state["text"], F.lit(LOCAL_PHONE), 0))
        return F.aggregate(values, state, lambda now, value: replace(now, value, _phone(value, key)))

    def search_all(state: Column, patterns: tuple[str, ...]) -> Column:
        if not patterns:
            return let(search_phones(state), lambda now: F.struct(
                F.translate(now["text"], letters, _DIGITS).alias("text"), now["n"].alias("n")))
        return let(search(state, patterns[0]), lambda now: search_all(now, patterns[1:]))

    return let(F.struct(found.alias("text"), F.lit(0).alias("n")), lambda state: search_all(state, CARDS))


def _secret(found: Column, key: str) -> Column:
    """Another hexadecimal number, the same for either case; in capitals if ``found`` has any."""
    return let(permuted_text(F.lower(found), key, (_HEX,)),
               lambda new: F.when(found.rlike("[A-F]"), F.upper(new)).otherwise(new))


def _address(found: Column, key: str) -> Column:
    """Another IPv4 address; four numbers with one above 255 stay as they are."""
    def replaced(parts: Column) -> Column:
        number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
        moved = let(permuted_number(number, 1 << 16, 1 << 16, key), lambda new: F.concat_ws(
            ".", *[(F.shiftright(new, shift) % 256).cast("string") for shift in (24, 16, 8, 0)]))
        return F.when(F.array_max(parts) < 256, moved).otherwise(found)
    return let(F.transform(F.split(found, r"\."), lambda part: part.cast("long")), replaced)


def _date(found: Column, pattern: str, key: str) -> Column:
    """Another date within the same 400 years; one that isn't in the calendar stays."""
    days = F.datediff(F.try_to_timestamp(found, F.lit(pattern)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
    cycle = _HIGH_DAYS * _LOW_DAYS

    def moved(day: Column) -> Column:
        new = permuted_number(F.pmod(day, F.lit(cycle)), _HIGH_DAYS, _LOW_DAYS, key).cast("int")
        start = F.date_add(F.lit(_FIRST_DAY).cast("date"), F.floor(day / cycle).cast("int") * cycle)
        return F.coalesce(F.date_format(F.date_add(start, new), pattern), found)
    return let(days, moved)


def pseudonym(found: Column, key: str) -> Column:
    """``text``, the pseudonym of one found value, or the value itself if it doesn't pass
    its check, and ``n``, how many values were replaced."""
    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    single = (
        F.when(found.contains("@"), F.concat(permuted_text(F.lower(found), f"{key}|email"), F.lit(".invalid")))
        .when(whole(ISO_DATE), _date(found, "yyyy-MM-dd", f"{key}|date"))
        .when(whole(DAY_FIRST_DATE), _date(found, "dd/MM/yyyy", f"{key}|date"))
        .when(whole(ADDRESS), _address(found, f"{key}|address"))
        .when(whole(SECRET), _secret(found, f"{key}|secret"))
        .when(found.startswith("+") | whole(LOCAL_PHONE), _phone(found, key)))
    return let(single, lambda new: F.when(new.isNull(), _in_numbers(found, key)).otherwise(
        F.struct(new.alias("text"), (new != found).cast("int").alias("n"))))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, how many
    values were.

    All other columns stay, but for one named ``n_replaced``. A NULL text stays NULL with 0 replaced; a text without
    personal data stays as it is. ``key`` chooses the permutations: the same key gives
    the same pseudonyms in every run.
    """
    def replaced(found: Column) -> Column:
        return let(F.transform(found, lambda value: pseudonym(value, key)), lambda new: F.struct(
            F.array_join(F.zip_with(F.split(F.col("text"), _ANY, -1), new, lambda before, name: F.concat(
                before, F.coalesce(name["text"], F.lit("")))), "").alias("text"),
            F.aggregate(new, F.lit(0), lambda total, one: total + one["n"]).alias("n_replaced")))

    result = let(F.regexp_extract_all("text", F.lit(_ANY), 0), lambda found: F.when(
        F.size(found) > 0, replaced(found)).otherwise(F.struct(F.col("text"), F.lit(0).alias("n_replaced"))))
    made = "_".join(["result", *docs.columns])  # no column has this name
    return (docs.withColumn(made, result)
            .withColumn("text", F.col(f"`{made}`.text"))
            .withColumn("n_replaced", F.coalesce(F.col(f"`{made}`.n_replaced"), F.lit(0))).drop(made))
