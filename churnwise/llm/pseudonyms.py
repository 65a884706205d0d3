"""Pseudonyms for personal data in texts, as Spark expressions.

Numbers and dates that pass their checks are permuted within their format by a keyed Feistel
network: a valid card number becomes another valid card number, a date another date. Values that
aren't numbers (mail addresses, secrets) get a keyed digest of the same form. Equal values have equal
pseudonyms in all documents, so records stay linked; without the key nobody can go back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10  # even, so that both halves are back in their places

#: The domain is one class of characters: a repeated group would overflow Java's stack on long ones.
MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
CLOUD_KEY = r"(?:AKIA|ASIA)[0-9A-Z]{16}"
HEX_SECRET = r"[0-9A-Fa-f]{32,64}"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
DATE = r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}|\d{3}[.-]\d{3}[.-]\d{4}"
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
CARD = r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5}"
#: A value stands alone: no letter, digit or part of a number goes on at its ends.
PERSONAL = (rf"(?<![\w.%+-])(?:{MAIL})(?![\w])|(?<![\w.])(?:{CLOUD_KEY}|{HEX_SECRET}|{ADDRESS}|{DATE}|{PHONE}|{SOCIAL}|{CARD})"
            r"(?!\w|[.-]\d)")
_DATE_FORMATS = {r"\d{4}-\d\d-\d\d": "yyyy-MM-dd", r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy", r"\d\d/\d\d/\d{4}": "MM/dd/yyyy"}
_FIRST_DAY, _DAYS = "1900-01-01", 256  # dates are permuted within 256 x 256 days


def _is(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def _draw(key: str, *parts: Column) -> Column:
    """A keyed 60-bit number of ``parts``."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def permuted(key: str, kind: str, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """Feistel permutation of the pairs left < lefts, right < rights: a struct of ``a`` and ``b``.

    Each round adds to one half a keyed number of the other, modulo its own size, and swaps them;
    the subtraction would undo it, so no two pairs meet.
    """
    names = ("a", "b", "n", "m")
    start = F.struct(*[c.cast("bigint").alias(n) for c, n in zip((left, right, lefts, rights), names)])

    def turn(s: Column, i: Column) -> Column:
        mixed = (s.a + _draw(key, F.lit(kind), i, s.n, s.m, s.b) % s.n) % s.n
        return F.struct(*[c.alias(n) for c, n in zip((s.b, mixed, s.m, s.n), names)])

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _with(value: Column, then) -> Column:
    """``then`` of ``value``, which is computed once however often ``then`` names it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _digits(key: str, kind: str, digits: Column) -> Column:
    """Another string of as many digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    pair = permuted(key, kind, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest),
                    F.pow(F.lit(10), half), F.pow(F.lit(10), rest))
    return _with(pair, lambda p: F.concat(F.lpad(p.a.cast("string"), half, F.lit("0")),
                                          F.lpad(p.b.cast("string"), rest, F.lit("0"))))


def _luhn(digits: Column) -> Column:
    """Sum of the digits of a card number by the Luhn rule, from its last digit on."""
    def term(c: Column, i: Column) -> Column:
        double = c.cast("int") * 2
        return F.when(i % 2 == 0, c.cast("int")).otherwise(double - F.when(double > 9, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), term), F.lit(0), lambda s, x: s + x)


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in their order, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def add(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(s.text, F.when(digit, F.substring(digits, s.next, F.lit(1))).otherwise(c)).alias("text"),
                        (s.next + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), start, add, lambda s: s.text)


def _card(key: str, value: Column) -> Column:
    def other(digits: Column) -> Column:
        body = _digits(key, "card", F.substring(digits, F.lit(1), F.length(digits) - 1))
        valid = _with(body, lambda b: F.concat(b, F.pmod(-_luhn(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(_luhn(digits) % 10 == 0, _refilled(value, valid)).otherwise(value)

    return _with(_only_digits(value), other)


def _phone(key: str, value: Column) -> Column:
    """The country code after a plus sign stays."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _refilled(rest, _digits(key, "phone", _only_digits(rest))))


def _social(key: str, value: Column) -> Column:
    """Numbers from 001-01-0001 on without the areas 000, 666 and from 900, which are never issued."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    pair = permuted(key, "social", area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1,
                    F.lit(898), F.lit(99 * 9999))
    return _with(pair, lambda p: F.format_string(
        "%03d-%02d-%04d", p.a + 1 + (p.a >= 665).cast("int"), F.floor(p.b / 9999) + 1, p.b % 9999 + 1))


def _address(key: str, value: Column) -> Column:
    parts = [F.split(value, r"\.")[i].cast("int") for i in range(4)]
    size = F.lit(1 << 16)
    pair = permuted(key, "address", parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size)
    return _with(pair, lambda p: F.concat_ws(".", *[x.cast("string") for half in (p.a, p.b) for x in (
        F.floor(half / 256), half % 256)]))


def _date(key: str, value: Column, form: str) -> Column:
    """Each span of 65,536 days from 1900-01-01 on, or before it, is permuted on its own."""
    size = F.lit(_DAYS)

    def other(day: Column) -> Column:
        n = F.datediff(day, F.lit(_FIRST_DAY).cast("date"))
        span = F.floor(n / _DAYS ** 2)
        at = n - span * _DAYS ** 2
        pair = permuted(key, "date", F.floor(at / _DAYS), at % _DAYS, size, size)
        moved = _with(pair, lambda p: F.date_format(F.date_add(
            F.lit(_FIRST_DAY).cast("date"), (span * _DAYS ** 2 + p.a * _DAYS + p.b).cast("int")), form))
        return F.when(day.isNull() | ~F.year(day).between(1721, 9800), value).otherwise(moved)

    return _with(F.try_to_timestamp(value, F.lit(form)).cast("date"), other)


def _digest(key: str, value: Column, length: Column | int) -> Column:
    return F.left(F.sha2(F.concat_ws(":", F.lit(key), value), 256), F.lit(length) if isinstance(length, int) else length)


def _secret(key: str, value: Column) -> Column:
    """Upper case if the value is; the same secret in another case has the same digits."""
    digest = _digest(key, F.lower(value), F.length(value))
    return F.when(value == F.upper(value), F.upper(digest)).otherwise(digest)


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of a value that ``PERSONAL`` matched; values that fail their check stay."""
    dates = [(pattern, lambda v, f=form: _date(key, v, f)) for pattern, form in _DATE_FORMATS.items()]
    rules = [
        (MAIL, lambda v: F.concat(F.lit("u"), _digest(key, F.lower(v), 12), F.lit("@"), F.split(v, "@")[1])),
        (CLOUD_KEY, lambda v: F.concat(F.left(v, F.lit(4)), F.upper(_digest(key, v, 16)))),
        (HEX_SECRET + r"(?<=[A-Fa-f].{0,63})", lambda v: _secret(key, v)),
        (ADDRESS, lambda v: _address(key, v)), *dates, (SOCIAL, lambda v: _social(key, v)),
        (CARD, lambda v: _card(key, v)), (PHONE, lambda v: _phone(key, v))]
    out = None
    for pattern, rule in rules:
        out = F.when(_is(value, pattern), rule(value)) if out is None else out.when(_is(value, pattern), rule(value))
    return out.otherwise(value)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced by pseudonyms under ``key``.

    Mail addresses, IPv4 addresses, dates, phone, social security and card numbers, cloud keys and
    long hexadecimal secrets in either case are replaced. All rows and columns stay, in one pass without a
    shuffle; null and empty texts stay as they are.
    """
    text = F.col(column)
    found = F.regexp_extract_all(text, F.lit(f"({PERSONAL})"), F.lit(0))
    between = F.split(text, PERSONAL, -1)

    def woven(values: Column) -> Column:
        pieces = F.zip_with(between, F.transform(values, lambda v: pseudonym(key, v)),
                            lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
        return F.when(F.size(values) > 0, F.array_join(pieces, "")).otherwise(text)

    return docs.withColumn(column, F.when(text.isNotNull(), _with(found, woven)))
