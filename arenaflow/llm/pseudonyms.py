"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Payment cards, phone and identity numbers, network addresses and dates are found
by pattern, checked (card checksums, calendar dates, address ranges), and
replaced by another value of the same format.  Replacement is a keyed permutation
of all values of that format, built from Feistel rounds: equal values stay equal
in every document, different ones stay different, and whoever has the key can
undo it.  The letters and digits of an e-mail address's local part are permuted
run by run.  All work is done by built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import texts

ROUNDS = 8
#: Stands in where the caller gives no key; whoever knows the key can undo the pseudonyms.
DEFAULT_KEY = "change-me"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
DATE = r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?!\d)"
IDENTITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|(?<![\d(])\(\d{3}\)|(?<![\d.-])\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7})(?!\d)"
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, IDENTITY, PHONE, CARD))

#: Days from 1900-01-01 to 2099-12-31, as a product of two near factors.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (319, 229)


def permute(value: Column, left: Column | int, right: Column | int, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``left * right - 1``.

    The number is split into two digits of radix ``left`` and ``right``; rounds
    in turn shift one of them by a keyed hash of the other.
    """
    a, b = (F.lit(x).cast("long") if isinstance(x, int) else x.cast("long") for x in (left, right))

    def shift(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), a, b, i, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(state: Column, i: Column) -> Column:
        l, r = state["l"], state["r"]
        even = F.struct(((l + shift(i, r) % a) % a).alias("l"), r.alias("r"))
        odd = F.struct(l.alias("l"), ((r + shift(i, l) % b) % b).alias("r"))
        return F.when(i % 2 == 0, even).otherwise(odd)

    start = F.struct(_div(value.cast("long"), b).alias("l"), (value.cast("long") % b).alias("r"))
    rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(rounds, start, step, lambda s: s["l"] * b + s["r"])


def _div(a: Column, b: Column) -> Column:
    """Whole-number quotient of non-negative numbers."""
    return F.call_function("div", a, b)


def _power(base: int, exponent: Column) -> Column:
    return F.pow(F.lit(base), exponent).cast("long")


def _run(chars: Column, first: str, radix: int, key: str) -> Column:
    """Permute a run of at most 12 characters of one alphabet, which starts at ``first``."""
    zero, n = ord(first), F.length(chars)
    value = F.aggregate(F.split(chars, ""), F.lit(0).cast("long"), lambda acc, c: acc * radix + F.ascii(c) - zero)
    half = _div(n, F.lit(2)).cast("int")
    new = permute(value, _power(radix, half), _power(radix, n - half), key)
    digits = F.transform(
        F.sequence(F.lit(1), n), lambda i: F.char((_div(new, _power(radix, n - i)) % radix + zero).cast("int"))
    )
    return F.array_join(digits, "")


def replace_each(text: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """``text`` with ``change`` applied to every match of ``pattern``; the rest stays as it is."""
    between = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), change)
    return F.array_join(F.zip_with(between, found, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")


def _refill(old: Column, digits: Column) -> Column:
    """Write ``digits`` over the last digits of ``old``, keeping everything else in place."""
    n = F.length(old)
    after = lambda i: F.length(F.regexp_replace(F.substring(old, i, n), "[^0-9]", ""))
    char = lambda i: F.substring(old, i, F.lit(1))
    place = lambda i: F.length(digits) - after(i) + 1
    filled = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.when(char(i).rlike("[0-9]") & (place(i) > 0), F.substring(digits, place(i), F.lit(1))).otherwise(char(i)),
    )
    return F.array_join(filled, "")


def _number(digits: Column, key: str) -> Column:
    """Permute a string of at most 18 digits among those of its length."""
    n = F.length(digits)
    half = _div(n, F.lit(2)).cast("int")
    new = permute(digits.cast("long"), _power(10, half), _power(10, n - half), key)
    return F.lpad(new.cast("string"), n, "0")


def _luhn(digits: Column, doubled_last: bool) -> Column:
    """Sum of the digits from the right, every second one doubled; ``doubled_last`` starts with a doubled one."""

    def add(acc: Column, c: Column) -> Column:
        value = F.ascii(c) - 48
        twice = value * 2 - F.when(value > 4, 9).otherwise(0)
        return F.struct(
            (acc["sum"] + F.when(acc["double"], twice).otherwise(value)).alias("sum"), (~acc["double"]).alias("double")
        )

    start = F.struct(F.lit(0).alias("sum"), F.lit(doubled_last).alias("double"))
    return F.aggregate(F.split(F.reverse(digits), ""), start, add, lambda acc: acc["sum"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _card(found: Column, key: str) -> Column:
    """Permute all digits but the last, and set that to keep the checksum; numbers that fail it stay."""
    digits = _digits(found)
    body = _number(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = (10 - _luhn(body, True) % 10) % 10
    return F.when(_luhn(digits, False) % 10 == 0, _refill(found, F.concat(body, check.cast("string")))).otherwise(found)


def _address(found: Column, key: str) -> Column:
    """Permute a network address among all of them; with a part over 255 it is something else and stays."""
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda acc, p: acc * 256 + p)
    new = permute(value, 1 << 16, 1 << 16, key)
    octets = [(F.shiftright(new, s) % 256).cast("string") for s in (24, 16, 8, 0)]
    return F.when(F.forall(parts, lambda p: p < 256), F.concat_ws(".", *octets)).otherwise(found)


def _date(found: Column, key: str) -> Column:
    """Permute a date among those of two centuries; impossible and other dates stay.

    With slashes, the month comes first where that gives a date.
    """
    out = found
    for form in ("dd/MM/yyyy", "MM/dd/yyyy", "yyyy-MM-dd"):
        day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        inside = (F.length(found) == 10) & day.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1)
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day, *DAY_FACTORS, key).cast("int"))
        out = F.when(inside, F.date_format(new, form)).otherwise(out)
    return out


def _email(found: Column, key: str) -> Column:
    local = F.substring_index(found, "@", 1)
    runs = lambda r: (
        F.when(r.rlike("^[0-9]"), _run(r, "0", 10, key))
        .when(r.rlike("^[a-z]"), _run(r, "a", 26, key))
        .otherwise(_run(r, "A", 26, key))
    )
    new = replace_each(local, "[0-9]{1,12}|[a-z]{1,12}|[A-Z]{1,12}", runs)
    return F.concat(new, F.lit("@"), F.substring_index(found, "@", -1))


def pseudonymise(text: Column | str, key: str) -> Column:
    """``text`` with every personal value replaced; null stays null, and texts without any stay as they are."""
    text = F.col(text) if isinstance(text, str) else text
    whole = lambda pattern: f"^(?:{pattern})$"

    def change(found: Column) -> Column:
        digits = _digits(found)
        last = F.substring(digits, -10, 10)
        return (
            F.when(found.contains("@"), _email(found, key))
            .when(found.rlike(whole(ADDRESS)), _address(found, key))
            .when(found.rlike(whole(DATE)), _date(found, key))
            .when(found.rlike(whole(IDENTITY)) | found.rlike(whole(PHONE)), _refill(found, _number(last, key)))
            .otherwise(_card(found, key))
        )

    # The first, cheap test spares most texts the search for personal values.
    return F.when(text.rlike("[0-9@]") & text.rlike(PERSONAL), replace_each(text, PERSONAL, change)).otherwise(text)


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every document's text with pseudonyms in place of personal values, and whether it changed."""
    docs = texts.read(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", pseudonymise("text", key).alias("new_text"), "text").select(
        "doc_id", F.col("new_text").alias("text"), F.coalesce(F.col("new_text") != F.col("text"), F.lit(False)).alias("changed")
    )
