"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets in text.

Every value is turned into a number within the range of its format and permuted
by a keyed Feistel network, so the pseudonym is a valid value of the same
format: card numbers keep a right check digit, dates stay dates, separators stay
where they were. Equal values get equal pseudonyms in all documents, different
values different ones, and the key's owner could reverse them. Values that fail
their format's check are not personal data and stay as they are.

A Feistel network splits a number into two halves and adds a keyed hash of one
half to the other, in turns. All of it is built-in column functions.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import bound, unused_name
from stationlake.sources.tables import read_table

ROUNDS = 8
# Dates from FIRST_DAY on, DAY_HALVES[0] * DAY_HALVES[1] days (to July 2099), take part.
FIRST_DAY = "1900-01-01"
DAY_HALVES = (272, 268)

# What is looked for; of values that start at one place the first kind counts.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+\-]*@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+",
    "secret": r"\bAKIA[A-Z0-9]{16}\b|\b[0-9a-f]{40}\b|\bpassword=[0-9a-f]{8,}\b",
    "date": r"\b\d{4}-\d{2}-\d{2}\b|\b\d{1,2}[./]\d{1,2}[./]\d{4}\b",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])",
    "phone": r"(?<!\d)(?:\+?1[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}(?!\d)",
    "card": r"(?<!\d)\d(?:[ \-]?\d){12,18}(?!\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def feistel(number: Column, left: Column, right: Column, key: str, kind: Column) -> Column:
    """Permutes the numbers from 0 to left * right - 1; `kind` gives each format a permutation of its own."""

    def step(s: Column, turn: Column) -> Column:
        hashed = F.sha2(F.concat_ws("|", F.lit(key), kind, left, right, turn, s["b"]), 256)
        mask = F.conv(F.substring(hashed, 1, 15), 16, 10).cast("long")
        # The halves change places, and their sizes with them.
        return F.struct(s["b"].alias("a"), F.pmod(s["a"] + F.pmod(mask, s["m"]), s["m"]).alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    start = F.struct(F.expr("0L").alias("a"), F.expr("0L").alias("b"), left.alias("m"), right.alias("n"))
    start = start.withField("a", F.floor(number / right)).withField("b", F.pmod(number, right))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["a"] * s["n"] + s["b"])


def _long(value: Column) -> Column:
    return value.cast("long")


def _check_digit(digits: Column) -> Column:
    """The Luhn check digit for `digits`."""
    places = F.split(F.reverse(digits), "")

    def weighed(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (2 - F.pmod(i, F.lit(2)))
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.filter(places, lambda d: d != ""), weighed), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def _permuted_text(value: Column, radix: int, key: str, kind: str) -> Column:
    """Permutes a string of digits of `radix` (16 or 36) in pieces of up to eight, each keyed by its place."""

    def piece(start: Column) -> Column:
        part = F.substring(value, start, F.lit(8))
        size = F.length(part)
        left = F.lit(radix).cast("double") ** F.ceil(size / 2)
        right = F.lit(radix).cast("double") ** F.floor(size / 2)
        number = feistel(_long(F.conv(part, radix, 10)), _long(left), _long(right), key, F.concat(F.lit(kind), start.cast("string")))
        return F.lpad(F.conv(number.cast("string"), 10, radix), size, F.lit("0"))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value), F.lit(8)), piece), "")


def _refilled(template: Column, characters: Column, kept: str) -> Column:
    """`template` with its characters other than those of the class `kept` replaced, in order, by `characters`."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def put(s: Column, c: Column) -> Column:
        stays = c.rlike(kept)
        return F.struct(
            F.concat(s["text"], F.when(stays, c).otherwise(F.substring(characters, s["at"], F.lit(1)))).alias("text"),
            (s["at"] + F.when(stays, 0).otherwise(1)).alias("at"),
        )

    return F.aggregate(F.split(template, ""), start, put, lambda s: s["text"])


def _email(value: Column, key: str) -> Column:
    """The name before the @ changes; its separators and the domain stay."""
    name = F.split_part(value, F.lit("@"), F.lit(1))
    plain = F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))
    return F.concat(_refilled(name, F.lower(_permuted_text(plain, 36, key, "email")), "^[^A-Za-z0-9]$"), F.lit("@"), F.split_part(value, F.lit("@"), F.lit(2)))


def _secret(value: Column, key: str) -> Column:
    """Access keys keep their prefix, passwords the word before them."""
    access_key = F.concat(F.lit("AKIA"), _permuted_text(F.substring(value, 5, 16), 36, key, "access key"))
    word = F.regexp_extract(value, "^(password=)?", 0)
    secret = F.lower(_permuted_text(F.substring(value, F.length(word) + 1, F.length(value)), 16, key, "secret"))
    return F.when(value.startswith("AKIA"), access_key).otherwise(F.concat(word, secret))


def _date(value: Column, key: str) -> Column:
    """ISO dates, and day/month/year with dots or slashes; zero padding follows the original's length."""
    iso = value.rlike("^[0-9]{4}-")
    slashed = F.regexp_replace(value, r"\.", "/")
    day = F.when(iso, F.try_to_date(value, "yyyy-MM-dd")).otherwise(F.try_to_date(slashed, "d/M/yyyy"))
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    left, right = (_long(F.lit(n)) for n in DAY_HALVES)
    valid = (number >= 0) & (number < DAY_HALVES[0] * DAY_HALVES[1])
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(_long(number), left, right, key, F.lit("date")).cast("int"))
    written = F.when(iso, F.date_format(moved, "yyyy-MM-dd")).when(value.contains("."), F.date_format(moved, "dd.MM.yyyy"))
    return F.when(valid, written.otherwise(F.date_format(moved, "dd/MM/yyyy"))).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: _long(p))
    number = F.aggregate(parts, F.expr("0L"), lambda a, p: a * 256 + p)
    half = _long(F.lit(1 << 16))
    moved = feistel(number, half, half, key, F.lit("address"))
    text = F.concat_ws(".", *[F.shiftrightunsigned(moved, s).bitwiseAND(F.lit(255)) for s in (24, 16, 8, 0)])
    return F.when(F.forall(parts, lambda p: p < 256), text).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Area code and exchange start with 2 to 9, as they must; the country code stays."""
    digits = F.right(F.regexp_replace(value, r"\D", ""), F.lit(10))
    area, exchange, line = (_long(F.substring(digits, a, n)) for a, n in ((1, 3), (4, 3), (7, 4)))
    half = _long(F.lit(80_000))
    moved = feistel((area - 200) * 8_000_000 + (exchange - 200) * 10_000 + line, half, half, key, F.lit("phone"))
    fresh = F.concat(
        (F.floor(moved / 8_000_000) + 200).cast("string"),
        (F.pmod(F.floor(moved / 10_000), F.lit(800)) + 200).cast("string"),
        F.lpad(F.pmod(moved, F.lit(10_000)).cast("string"), 4, "0"),
    )
    country = F.regexp_extract(value, r"^(\+?1[ .\-]?(?=\(|\d{3}[ .\-]))", 1)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.when((area >= 200) & (exchange >= 200), F.concat(country, _refilled(rest, fresh, r"^\D$"))).otherwise(value)


def _card(value: Column, key: str) -> Column:
    """The first digit tells the card's scheme and stays; the last one is the check digit."""
    digits = F.regexp_replace(value, r"\D", "")
    size = F.length(digits)
    body = F.substring(digits, F.lit(2), size - 2)
    left, right = (_long(F.lit(10).cast("double") ** f((size - 2) / 2)) for f in (F.ceil, F.floor))
    moved = F.lpad(feistel(_long(body), left, right, key, F.lit("card")).cast("string"), size - 2, F.lit("0"))
    start = F.concat(F.substring(digits, 1, 1), moved)
    valid = F.right(digits, F.lit(1)) == _check_digit(F.substring(digits, F.lit(1), size - 1))
    return F.when(valid, _refilled(value, F.concat(start, _check_digit(start)), r"^\D$")).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself if it fails its format's check."""
    makers = {"email": _email, "secret": _secret, "date": _date, "address": _address, "phone": _phone, "card": _card}

    def choose(v: Column) -> Column:
        return reduce(
            lambda rest, kind: F.when(v.rlike(f"^(?:{PATTERNS[kind]})$"), makers[kind](v, key)).otherwise(rest), reversed(PATTERNS), v
        )

    return bound(value, choose)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """`docs` (with text) with personal values replaced, and `replaced`, the number of values that changed.

    All rows and other columns stay as they are; NULL and empty texts too.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))

    def rebuilt(values: Column) -> Column:
        fresh = F.transform(values, lambda v: pseudonym(v, key))
        changed = F.aggregate(F.zip_with(values, fresh, lambda a, b: F.when(a != b, 1).otherwise(0)), F.lit(0), lambda a, b: a + b)
        between = F.split("text", ANY, -1)
        text = F.array_join(F.flatten(F.zip_with(between, fresh, lambda gap, v: F.array(gap, F.coalesce(v, F.lit(""))))), "")
        return F.when(F.size(values) > 0, F.struct(text.alias("text"), changed.alias("replaced")))

    # Texts without any digit hold none of the formats but some addresses, which have an @.
    new = F.when(F.col("text").rlike("[0-9@]"), bound(found, rebuilt))
    others = [c for c in docs.columns if c not in ("text", "replaced")]
    name = unused_name(docs, "new")
    return docs.withColumn(name, new).select(
        *others, F.coalesce(f"{name}.text", "text").alias("text"), F.coalesce(f"{name}.replaced", F.lit(0)).alias("replaced")
    )


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """The whole `documents` table with pseudonyms for personal values.

    Whoever knows the key can reverse them. Without one a secret key is drawn for
    this run, so pseudonyms of different runs can't be linked.
    """
    return pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), key or secrets.token_hex(16))
