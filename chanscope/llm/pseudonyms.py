"""Replacing personal data by pseudonyms of the same format.

Numbers, addresses and dates are first validated (card check digit and issuer range,
octets up to 255, real calendar dates), so look-alikes stay untouched.  A valid value
is then permuted within its format by a keyed Feistel network: a pseudonym is again a
valid value of the same shape, two values never share one, and equal values get equal
pseudonyms in every document, so records stay linked without naming anybody.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.corpus import documents

ROUNDS = 6
GROUP = 32

# Digits after the country code, where every number has as many.
NATIONAL_DIGITS = {1: 10, 7: 10, 31: 9, 33: 9, 34: 9, 41: 9, 48: 9, 61: 9, 91: 10}
NATIONAL = "|".join(f"{code}(?:[ .()-]{{0,2}}[0-9]){{{n}}}(?![0-9])"
                    for code, n in NATIONAL_DIGITS.items())

# One pattern per kind, tried in this order at each place of a text.  <card> stands for
# the valid cards of the text, so that no number beside a card can join or split it.
PATTERNS = {
    "email": r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++"
             r"@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)+",
    "ip": r"(?<![\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "date": r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    # No number has more than 15 digits; what follows them is another one.
    "phone": rf"(?<![0-9+])\+(?:{NATIONAL}|[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,4}}\)[ .-]?)?[0-9]{{2,4}}"
             r"(?:[ .-]?(?!<card>)[0-9]{2,4}){1,4}(?![0-9])"
             rf"(?<!\+[0-9]{'[ .()-]{0,2}[0-9]' * 15}[0-9 .()-]{{0,20}}))",
    "card": "<card>",
}
ANY = "|".join(PATTERNS.values())
NO_CARD = "(?!)"
# Where a card of n digits can stand; candidates may overlap, the check digit decides.
CARD_START, CARD_END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
CARD_DIGITS = (16, 15, 14, 19, 13)
CARD_HINT = CARD_START + "[2-6](?:[ -]?[0-9]){12}"
# Every value holds an @ sign or a longer stretch of digits and their separators, which
# is much quicker to rule out.
HINT = r"@|[0-9][0-9 ().-]{5,}[0-9]"

# Issuer prefixes and lengths of payment cards.
CARD = (r"^(4[0-9]{12}([0-9]{3}){0,2}|5[1-5][0-9]{14}|2[2-7][0-9]{14}|3[47][0-9]{13}"
        r"|3[068][0-9]{12}|35[0-9]{14}|6[0245][0-9]{14})$")

# National ids: the area is 001 to 899 but not 666, the group 01 to 99, the serial 0001 to 9999.
INVALID_ID = "^(000|666|9)|-00-|-0000$"
ID_BASES = (898, 99, 9999)

# The 73,049 days of 1900 to 2099 are 17 x 4297, the two digits of a day number.
FIRST_DAY, DAY_BASES = "1900-01-01", (17, 4297)


def permute(symbols: Column, bases: Column, key: str) -> Column:
    """Keyed permutation of an array of numbers, each staying below its own base.

    Halves take turns: each symbol of one half is shifted, modulo its base, by a keyed
    hash of the other half, which undoes exactly and so maps no two inputs to one.
    """
    def swap(state: Column, turn: Column) -> Column:
        size = F.size(state.symbols)
        half = F.floor(size / 2).cast("int")
        even = turn % 2 == 0
        fixed = F.when(even, F.slice(state.symbols, half + 1, size)).otherwise(
            F.slice(state.symbols, F.lit(1), half))
        seed = F.concat_ws(",", F.lit(key), turn, fixed.cast("array<string>"))

        def shift(s: Column, i: Column) -> Column:
            noise = F.conv(F.substring(F.sha2(F.concat_ws("/", seed, i), 256), 1, 12), 16, 10)
            return F.when((i < half) == even, F.pmod(
                s + noise.cast("long"), F.get(state.bases, i))).otherwise(s)
        return F.struct(F.transform(state.symbols, shift).alias("symbols"),
                        state.bases.alias("bases"))

    return F.aggregate(F.array(*[F.lit(n) for n in range(ROUNDS)]),
                       F.struct(symbols.alias("symbols"), bases.alias("bases")), swap,
                       lambda state: state.symbols)


def _longs(values: Column) -> Column:
    return values.cast("array<bigint>")


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


@cache
def _alphabet() -> tuple[list[tuple[int, int, int]], int]:
    """All letters, marks and digits beyond ASCII, ordered by category and code point, as
    runs of (first code point, place in the order, length), and their number."""
    order = sorted((kind, code) for code in range(128, sys.maxunicode + 1)
                   if (kind := unicodedata.category(chr(code)))[0] in "LMN")
    runs, before = [], None
    for place, (kind, code) in enumerate(order):
        if before != (kind, code - 1):
            runs.append((code, place, 0))
        runs[-1] = (*runs[-1][:2], runs[-1][2] + 1)
        before = kind, code
    return runs, len(order)


def _moved_between(value: Column, source: int, to: int) -> Column:
    """Code point (0) of a place (1) in ``_alphabet``, or the reverse; null if not in it."""
    packed = ",".join(str(r[source] << 42 | r[to] << 21 | r[2]) for r in _alphabet()[0])
    runs = _longs(F.split(F.lit(packed), ","))
    run = F.array_max(F.filter(runs, lambda r: r < F.shiftleft(value + 1, 42)))
    into = value - F.shiftright(run, 42)
    low = F.lit((1 << 21) - 1).cast("long")
    return F.when(into < run.bitwiseAND(low), F.shiftright(run, 21).bitwiseAND(low) + into)


def permute_characters(value: Column, key: str, keep_first: int | Column = 0,
                       beyond_ascii: bool = False) -> Column:
    """Permutes ASCII letters and digits within their kind and, ``beyond_ascii``, others
    within groups of ``GROUP`` neighbours of one category, so a script mostly stays.
    Other characters, and the first ``keep_first`` ones, stay."""
    def code(c: Column) -> Column:
        return F.ascii(c).cast("long")

    def first_of(c: Column) -> Column:
        return (F.when(c.rlike("^[0-9]$"), 48).when(c.rlike("^[a-z]$"), 97)
                .when(c.rlike("^[A-Z]$"), 65).cast("long"))

    def place_of(c: Column) -> Column:
        return (F.when(code(c) > 127, _moved_between(code(c), 0, 1)) if beyond_ascii
                else F.lit(None).cast("long"))

    chars = F.transform(_characters(value), lambda c, i: F.struct(
        c.alias("c"), F.when(i >= keep_first, first_of(c)).alias("first"),
        F.when(i >= keep_first, place_of(c)).alias("place")))
    symbols = F.transform(chars, lambda x: F.coalesce(
        code(x.c) - x.first, x.place % GROUP, code(x.c)))
    bases = F.transform(chars, lambda x: F.when(x.first == 48, 10).when(x.first > 48, 26).when(
        x.place.isNotNull(), F.least(F.lit(GROUP), _alphabet()[1] - x.place + x.place % GROUP)
    ).otherwise(1).cast("long"))
    # A base of 1 would turn a fixed character into 0, so it is put back from the text.
    moved = permute(symbols, bases, key)
    def character(x: Column, s: Column) -> Column:
        if not beyond_ascii:
            return F.coalesce(F.char(x.first + s), x.c)
        other = F.lpad(F.hex(_moved_between(x.place - x.place % GROUP + s, 1, 0)), 8, "0")
        return F.when(x.place.isNotNull(), F.decode(F.unhex(other), "UTF-32")).otherwise(
            F.coalesce(F.char(x.first + s), x.c))
    return F.array_join(F.zip_with(chars, moved, character), "")


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Card checksum of a digit string, doubling each second digit from the right,
    starting with the last one if ``doubled`` is 0, else with the one before."""
    def worth(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == doubled, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(F.transform(_characters(F.reverse(digits)), worth), F.lit(0),
                       lambda a, b: a + b)


def _email(v: Column, key: str) -> Column:
    return F.concat(permute_characters(F.substring_index(v, "@", 1), key, beyond_ascii=True),
                    F.lit("@"), F.substring_index(v, "@", -1))


def _ip(v: Column, key: str) -> Column:
    octets = _longs(F.split(v, r"\."))
    moved = permute(octets, F.array_repeat(F.lit(256).cast("long"), 4), key)
    return F.when(~F.exists(octets, lambda o: o > 255),
                  F.array_join(moved.cast("array<string>"), "."))


def _date(v: Column, key: str) -> Column:
    day = F.date_diff(F.try_to_timestamp(v, F.lit("yyyy-MM-dd")).cast("date"),
                      F.lit(FIRST_DAY).cast("date")).cast("long")
    high, low = DAY_BASES
    moved = permute(F.array(F.floor(day / low), day % low),
                    _longs(F.array(F.lit(high), F.lit(low))), key)
    return F.date_add(F.lit(FIRST_DAY).cast("date"),
                      (moved[0] * low + moved[1]).cast("int")).cast("string")


def _national_id(v: Column, key: str) -> Column:
    # The valid values of each part are numbered from 0, so the permutation stays among them.
    area, group, serial = (p.cast("long") for p in (
        F.substring(v, 1, 3), F.substring(v, 5, 2), F.substring(v, 8, 4)))
    moved = permute(F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1),
                    _longs(F.array(*[F.lit(b) for b in ID_BASES])), key)
    return F.when(~v.rlike(INVALID_ID), F.format_string(
        "%03d-%02d-%04d", moved[0] + F.when(moved[0] >= 665, 2).otherwise(1), moved[1] + 1,
        moved[2] + 1))


def _phone(v: Column, key: str) -> Column:
    digits = F.length(F.regexp_replace(v, "[^0-9]", ""))
    return F.when(digits.between(8, 15), permute_characters(v, key, keep_first=4))


def valid_card(v: Column) -> Column:
    digits = F.regexp_replace(v, "[ -]", "")
    return digits.rlike(CARD) & (luhn_sum(digits, 1) % 10 == 0)


def card_pattern(text: Column) -> Column:
    """Pattern of exactly the valid cards of a text, also between other numbers."""
    found = F.concat(*[F.regexp_extract_all(text, F.lit(
        f"{CARD_START}(?=([2-6](?:[ -]?[0-9]){{{n - 1}}}){CARD_END})"), F.lit(1))
        for n in CARD_DIGITS])
    cards = F.array_join(F.array_distinct(F.filter(found, valid_card)), "|")
    return F.when(text.rlike(CARD_HINT) & (cards != ""), F.concat(
        F.lit(f"{CARD_START}(?:"), cards, F.lit(f"){CARD_END}"))).otherwise(NO_CARD)


def _card(v: Column, key: str) -> Column:
    # The two digits that tell the issuer stay, the check digit is worked out anew.
    issuer = F.when(v.rlike("^[0-9]{2}"), 2).otherwise(3)
    body = permute_characters(F.substring(v, F.lit(1), F.length(v) - 1), key, keep_first=issuer)
    check = F.pmod(-luhn_sum(F.regexp_replace(body, "[ -]", ""), 0), F.lit(10))
    return F.when(valid_card(v), F.concat(body, check.cast("string")))


PSEUDONYMS: dict[str, Callable[[Column, str], Column]] = {
    "email": _email, "ip": _ip, "date": _date, "national_id": _national_id,
    "phone": _phone, "card": _card,
}


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and a column ``replaced``:
    an array of ``(kind, start, end)`` in code points of the original text, end excluded.

    Whoever holds ``key`` can recognise a value by its pseudonym, so it belongs in a
    secret store.  A null text stays null with no replacements, an empty one stays empty;
    a column named ``replaced`` in the input is overwritten.
    """
    text = F.col(text_col)
    pattern = F.col("__pattern")
    found = F.regexp_extract_all(text, F.concat(F.lit("("), pattern, F.lit(")")), F.lit(1))

    def replacement(value: Column) -> Column:
        choice = F.lit(None).cast("struct<kind:string,value:string>")
        for kind in reversed(PATTERNS):
            # A value found in context is told apart by its shape alone.
            shape = PATTERNS[kind].replace("<card>", NO_CARD) if kind != "card" else "[0-9 -]+"
            choice = F.when(value.rlike(f"^(?:{shape})$"), F.struct(
                F.lit(kind).alias("kind"), PSEUDONYMS[kind](value, f"{key}/{kind}").alias("value"))
            ).otherwise(choice)
        return F.struct(value.alias("old"), choice.alias("new"))

    parts = docs.withColumn("__pattern", F.when(text.rlike(HINT), F.replace(
        F.lit(ANY), F.lit("<card>"), card_pattern(text)))) \
        .withColumn("__gaps", F.split(text, pattern, -1)) \
        .withColumn("__found", F.when(F.col("__gaps").isNotNull(), F.transform(found, replacement)))
    joined = F.zip_with("__gaps", "__found", lambda gap, f: F.concat(
        gap, F.coalesce(f.new.value, f.old, F.lit(""))))
    places = F.aggregate(
        F.zip_with("__gaps", "__found", lambda gap, f: F.struct(
            F.length(gap).alias("gap"), F.length(f.old).alias("size"),
            F.when(f.new.value.isNotNull(), f.new.kind).alias("kind"))),
        F.struct(F.lit(0).alias("at"),
                 F.array().cast("array<struct<kind:string,start:int,end:int>>").alias("spans")),
        lambda s, x: F.struct(
            (s.at + x.gap + F.coalesce(x["size"], F.lit(0))).alias("at"),
            F.when(x.kind.isNull(), s.spans).otherwise(F.array_append(s.spans, F.struct(
                x.kind.alias("kind"), (s.at + x.gap).alias("start"),
                (s.at + x.gap + x["size"]).alias("end")))).alias("spans")),
        lambda s: s.spans)
    return (parts.withColumn(text_col, F.when(F.col("__gaps").isNull(), text)
                             .otherwise(F.array_join(joined, "")))
            .withColumn("replaced", F.coalesce(places, F.array().cast(
                "array<struct<kind:string,start:int,end:int>>")))
            .drop("__pattern", "__gaps", "__found"))


def document_pseudonyms(spark: SparkSession, root: str, key: str = "chanscope") -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms."""
    scrubbed = pseudonymise(documents(spark, root).select("doc_id", "text"), key)
    count = lambda kind: F.size(F.filter("replaced", lambda r: r.kind == kind))
    return scrubbed.select("doc_id", *[count(k).alias(f"n_{k}") for k in PATTERNS],
                           "replaced", "text")
