"""Pseudonyms for personal numbers, dates and addresses in running text.

Every value found is replaced by another one of the same format: a card
number by a card number with a valid check digit, a date by a date, an IP
address by an IP address. The replacement is a keyed permutation, so equal
values get equal pseudonyms in every document, different values stay
different, and nobody without the key can undo it.

A value is read as a row of digits, each with its own base (10 for a decimal
digit, 256 for a part of an IP address). A Feistel network permutes the row:
in every round the digits of one half are shifted by a keyed hash of the
other half, modulo their bases.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.tables import load_text_table

KEY_SETTING = "spark.fleetscope.pseudonymKey"
ROUNDS = 10
# Dates are permuted within 250 x 292 days from this one (until 2099-11-12).
FIRST_DAY, DAY_BASES = "1900-01-01", (250, 292)

# What a value of each kind looks like, in the order in which they are tried.
PATTERNS = {
    # The part before the @ has 64 characters at most, as in the mail standard.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@"
             r"(?=[A-Za-z0-9-]+\.[A-Za-z0-9-])[A-Za-z0-9.-]*[A-Za-z0-9-]",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "date": r"(?<!\d)(?:19|20)\d\d-[01]\d-[0-3]\d(?!\d)",
    "phone": r"(?<!\d)\+\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]?\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
ANY = "|".join(PATTERNS.values())
SYMBOLS = {"lower": "abcdefghijklmnopqrstuvwxyz", "digit": "0123456789",
           "hex": "0123456789abcdef"}


def _let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def feistel(values: Column, bases: Column, key: str) -> Column:
    """Permute a row of digits, each below its base, under `key`."""
    half = F.floor(F.size(values) / 2).cast("int")
    rest = F.size(values) - half

    def one_round(s: Column, i: Column) -> Column:
        pad = F.sha2(F.concat_ws(",", F.lit(key), i.cast("string"),
                                 F.array_join(s["bases"], " "),
                                 F.array_join(s["right"], " ")), 512)

        def shifted(pad: Column) -> Column:
            def shift(v: Column, j: Column) -> Column:
                by = F.conv(F.substring(pad, F.pmod(j, F.lit(42)) * 3 + 1, F.lit(3)), 16, 10)
                return F.pmod(v + by.cast("int"), F.get(s["bases"], j))
            return F.transform(s["left"], shift)

        bases = F.concat(F.slice(s["bases"], F.size(s["left"]) + 1, F.size(s["right"])),
                         F.slice(s["bases"], F.lit(1), F.size(s["left"])))
        return F.struct(s["right"].alias("left"), _let(pad, shifted).alias("right"),
                        bases.alias("bases"))

    kind = "struct<left:array<int>,right:array<int>,bases:array<int>>"
    start = F.struct(F.slice(values, F.lit(1), half).alias("left"),
                     F.slice(values, half + 1, rest).alias("right"), bases.alias("bases"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start.cast(kind),
                       lambda s, i: one_round(s, i).cast(kind),
                       lambda s: F.concat(s["left"], s["right"]))


def _characters(text: Column, symbols: tuple[str, ...], key: str) -> Column:
    """Permute the characters of `text` that are in one of the `symbols`
    (each within its own); the others neither change nor matter."""
    chosen = "[^" + "".join(symbols) + "]"

    def base_and_value(c: Column) -> Column:
        found = F.lit(None)
        for s in symbols:
            found = F.when(F.instr(F.lit(s), c) > 0, F.struct(
                F.lit(len(s)).alias("base"), (F.instr(F.lit(s), c) - 1).alias("value"),
                F.lit(s).alias("set"))).otherwise(found)
        return found

    def refilled(parts: Column) -> Column:
        new = feistel(F.transform(parts, lambda p: p["value"]),
                      F.transform(parts, lambda p: p["base"]), key)

        def filled(new: Column) -> Column:
            def one(c: Column, i: Column) -> Column:
                nth = F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), chosen, "")) - 1
                return F.when(c.rlike(chosen), c).otherwise(
                    F.substring(F.get(parts, nth)["set"], F.get(new, nth) + 1, F.lit(1)))
            return F.array_join(F.transform(F.split(text, ""), one), "")
        return _let(new, filled)

    digits = F.split(F.regexp_replace(text, chosen, ""), "")
    return _let(F.transform(digits, base_and_value), refilled)


def luhn_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled."""
    def add(total: Column, d: Column) -> Column:
        n = d["n"] * F.when(d["i"] % 2 == 1, 2).otherwise(1)
        return total + F.when(n > 9, n - 9).otherwise(n)
    numbered = F.transform(F.reverse(F.split(digits, "")), lambda c, i: F.struct(
        c.cast("int").alias("n"), i.alias("i")))
    return F.aggregate(numbered, F.lit(0), add)


def _card(text: Column, key: str) -> Column:
    """Another number with a valid check digit; an invalid number stays."""
    digits = F.regexp_replace(text, "[ -]", "")
    body = _characters(F.substring(text, F.lit(1), F.length(text) - 1), (SYMBOLS["digit"],), key)

    def checked(body: Column) -> Column:
        bare = F.concat(F.regexp_replace(body, "[ -]", ""), F.lit("0"))
        return F.concat(body, F.pmod(10 - luhn_sum(bare) % 10, F.lit(10)).cast("string"))
    return F.when(luhn_sum(digits) % 10 == 0, _let(body, checked)).otherwise(text)


def _ip(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    bases = F.array(*[F.lit(256)] * 4)
    return F.array_join(feistel(parts, bases, key).cast("array<string>"), ".")


def _date(text: Column, key: str) -> Column:
    """Another day; impossible dates and days out of range stay."""
    a, b = DAY_BASES
    day = F.datediff(F.try_to_date(text, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    row = F.array(F.floor(day / b).cast("int"), F.pmod(day, F.lit(b)))
    new = _let(feistel(row, F.array(F.lit(a), F.lit(b)), key), lambda v: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), F.get(v, F.lit(0)) * b + F.get(v, F.lit(1))),
        "yyyy-MM-dd"))
    return F.when(day.between(0, a * b - 1), new).otherwise(text)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value."""
    lower, digit, hexa = (SYMBOLS[s] for s in ("lower", "digit", "hex"))

    def only(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    before_at = F.substring_index(value, "@", 1)
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)|^\+\d", 0)
    return (F.when(only("email"), F.concat(
                _characters(before_at, (lower, lower.upper(), digit), key),
                F.lit("@"), F.substring_index(value, "@", -1)))
            .when(only("ip"), _ip(value, key))
            .when(only("date"), _date(value, key))
            .when(only("phone"), F.concat(country, _characters(
                F.substring(value, F.length(country) + 1, F.length(value)), (digit,), key)))
            .when(value.rlike("^[0-9a-f]{32,64}$"), _characters(value, (hexa,), key))
            .when(value.rlike("^[0-9A-F]{32,64}$"), _characters(value, (hexa.upper(),), key))
            .otherwise(_card(value, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal values in column `text`; add `n_replaced`.

    Null and empty texts stay as they are with 0 replacements. Numbers that
    fail their check are no personal values and stay. Repeated rows stay
    repeated and get equal pseudonyms. Other columns pass through;
    a column named `n_replaced` is replaced.
    """
    source = F.col(f"`{text}`")
    found = F.regexp_extract_all(source, F.lit(ANY), F.lit(0))
    pairs = F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))

    def replaced(pairs: Column) -> Column:
        between = F.split(source, ANY, -1)
        joined = F.transform(between, lambda part, i: F.concat(
            part, F.coalesce(F.get(pairs, i)["new"], F.lit(""))))
        return F.struct(F.array_join(joined, "").alias("text"), F.size(F.filter(
            pairs, lambda p: p["old"] != p["new"])).alias("n"))

    names = [c for c in docs.columns if c != "n_replaced"]
    result = F.when(source.rlike(ANY), _let(pairs, replaced)).otherwise(
        F.struct(source.alias("text"), F.lit(0).alias("n")))
    out = docs.select(*[F.col(f"`{c}`") for c in names], result.alias("n_replaced"))
    return out.select(*[F.col("n_replaced.text").alias(c) if c == text else F.col(f"`{c}`")
                        for c in names], F.col("n_replaced.n").alias("n_replaced"))


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal values replaced.

    The key is read from the session setting KEY_SETTING: whoever knows it can
    link pseudonyms to values. Without one, a random key is drawn, and equal
    values are linked within this run only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(load_text_table(spark, tables).select("doc_id", "text"), key)
