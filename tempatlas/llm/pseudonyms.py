"""Replace personal data by pseudonyms of the same format.

Numbers and dates are validated first (check digits, octet and calendar
ranges), then permuted within their format by a keyed Feistel network. The
permutation depends only on the key and the kind of value, so equal values stay
linked across documents, different ones stay different, and a card number keeps a
valid check digit. Text without personal data is left as it is.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import prod

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

ROUNDS = 8
KEY_SETTING = "spark.tempatlas.pseudonymKey"
# Stands in where a session names no key; set a secret one for real data.
PLAIN_KEY = "tempatlas"

ALPHABETS = {c: a for a in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") for c in a}
HEX = [dict.fromkeys(a, a) for a in ("0123456789abcdef", "0123456789ABCDEF")]
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
# The keyword may be any part of a name such as AWS_SECRET_ACCESS_KEY or clientSecret.
SECRET = re.compile(r"""((?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)(?:(?=[\d_-]|[A-Z][a-z])[A-Za-z0-9_-]{1,64})?
    ["']?\s*[=:]\s*["']?)([A-Za-z0-9+/_=-]{12,})""", re.VERBOSE)
IBAN = r"[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?"
# French and Spanish numbers written in pairs.
PAIRS = r"""(?:(?:\+|00)33[ .-]?(?:\(0\)[ .-]?)?|0)[1-9](?:[ .-]\d\d){4}
  | (?:(?:\+|00)34[ .-]?)?(?:[6-9]\d\d(?:[ .-]\d\d){3}|[89]\d[ -]\d{3}(?:[ -]\d\d){2})"""
LONG_GROUPS = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}"
# Groups of any length, which a country code or a leading 0 must introduce.
ANY_GROUPS = r"""\+\d{1,7}(?:[ .-]?\(\d{1,4}\)[ .-]?\d{1,10})?(?:[ .-]\d{1,10}){0,12}
  | \(0\d{1,4}\)(?:[ .-]?\d{1,8})(?:[ .-]\d{1,8}){0,12}
  | 0\d{1,4}(?P<s3>[ .-])\d{1,8}(?:(?P=s3)\d{1,8}){1,12}"""
NUMBER = re.compile(rf"""(?<![\w.+])(?:
    (?P<ip>\d{{1,3}}(?:\.\d{{1,3}}){{3}})(?![\w]|\.\d)
  | (?P<ymd>\d{{4}}(?P<s1>[-/.])\d{{1,2}}(?P=s1)\d{{1,2}})(?!\w|[-/.]\d)
  | (?P<dmy>\d{{1,2}}(?P<s2>[-/.])\d{{1,2}}(?P=s2)\d{{4}})(?!\w|[-/.]\d)
  | (?P<ssn>\d{{3}}-\d{{2}}-\d{{4}})(?!\w|-\d)
  | (?P<iban>{IBAN})(?!\w)
  | (?P<card>\d{{13,19}}|\d{{4}}(?P<s4>[ -])(?:\d{{4}}(?P=s4)\d{{4}}(?P=s4)\d{{4}}(?:(?P=s4)?\d{{1,3}})?|\d{{6}}(?P=s4)\d{{4,5}}))(?!\w|-\d)
  | (?P<phone>{PAIRS}|{LONG_GROUPS}(?![ .-]\d\d(?!\d))|\+\d{{8,15}}|{ANY_GROUPS}|{LONG_GROUPS})(?!\w|[-.]\d)
)""", re.VERBOSE)
# Numbers that show by their groups where they end, so that other digits may stand next to them.
GROUPED = re.compile(rf"""(?<![\w.+])(?:
    (?P<iban>{IBAN})(?!\w)
  | (?P<card>(?<![A-Z]{{2}}\d\d[ ])[2-6](?:\d{{12,18}}|\d{{3}}(?P<s>[ -])(?:\d{{4}}(?P=s)\d{{4}}(?P=s)\d{{4}}|\d{{6}}(?P=s)\d{{4,5}})))(?!\w)
  | (?P<phone>{PAIRS})(?!\w|[-.]\d)
)""", re.VERBOSE)
GROUP_START = re.compile(r"(?<=[ .-])[\w+(]")


def permute(values: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed permutation of all lists with ``0 <= values[i] < sizes[i]``."""
    half = (len(values) + 1) // 2
    if half == len(values):  # a single position turns by a keyed step
        return [(v + int.from_bytes(blake2b(kind.encode(), key=key).digest(), "big") % max(1, s - 1) + 1) % s for v, s in zip(values, sizes)]
    halves, spans = [], (prod(sizes[:half]), prod(sizes[half:]))
    for part, radix in ((values[:half], sizes[:half]), (values[half:], sizes[half:])):
        number = 0
        for v, s in zip(part, radix):
            number = number * s + v
        halves.append(number)
    for turn in range(ROUNDS):
        one = turn % 2
        seed = f"{kind}:{sizes}:{turn}:{halves[1 - one]}".encode()
        step = int.from_bytes(blake2b(seed, key=key).digest() + blake2b(seed + b"+", key=key).digest(), "big")
        halves[one] = (halves[one] + step) % spans[one]
    result: list[int] = []
    for number, radix in zip(halves, (sizes[:half], sizes[half:])):
        part = []
        for s in reversed(radix):
            number, v = divmod(number, s)
            part.append(v)
        result += reversed(part)
    return result


def permute_text(text: str, key: bytes, kind: str, alphabets: dict[str, str] = ALPHABETS) -> str:
    """Permute letters and digits within their alphabets; everything else stays in place."""
    at = [i for i, c in enumerate(text) if c in alphabets]
    if not at:
        return text
    found = [alphabets[text[i]] for i in at]
    out = list(text)
    for i, alphabet, v in zip(at, found, permute([a.index(text[i]) for i, a in zip(at, found)], [len(a) for a in found], key, kind)):
        out[i] = alphabet[v]
    return "".join(out)


def luhn_digit(digits: str) -> int:
    """The check digit that follows the digits of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-1][::2])
    return -(doubled + sum(map(int, digits[::-1][1::2]))) % 10


def fill_digits(form: str, digits: str) -> str:
    """The digits in the places that digits or letters have in ``form``."""
    rest = iter(digits)
    return "".join(next(rest) if c.isalnum() else c for c in form)


def card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    body = permute_text(digits[:-1], key, "card")
    return fill_digits(text, body + str(luhn_digit(body)))


def iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or iban_check(plain[:2], plain[4:]) != int(plain[2:4]):
        return None
    account = permute_text(plain[4:], key, "iban")
    return fill_digits(text, f"{plain[:2]}{iban_check(plain[:2], account):02d}{account}")


def ip(text: str, key: bytes) -> str | None:
    octets = list(map(int, text.split(".")))
    return ".".join(map(str, permute(octets, [256] * 4, key, "ip"))) if max(octets) < 256 else None


def ssn(text: str, key: bytes) -> str | None:
    def valid(s: str) -> bool:
        return s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000"

    if not valid(text):
        return None
    text = permute_text(text, key, "ssn")
    while not valid(text):  # walking on until the result is valid keeps it a permutation of the valid ones
        text = permute_text(text, key, "ssn")
    return text


def date(text: str, key: bytes) -> str | None:
    parts = re.split(r"[-/.]", text)
    year_first = len(parts[0]) == 4
    year, second, third = (parts if year_first else parts[::-1])
    month_first = not year_first and int(second) > 12
    month, day = (third, second) if month_first else (second, third)
    try:
        place = dt.date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    span = LAST_DAY - FIRST_DAY + 1
    if not 0 <= place < span:
        return None
    while True:
        high, low = permute([place // 300, place % 300], [span // 300 + 1, 300], key, "date")
        place = high * 300 + low
        new = dt.date.fromordinal(FIRST_DAY + place) if place < span else None
        # A date without padding or with the month in front must read the same way again.
        if new and not (month_first and new.day <= 12):
            break
    texts = [f"{new.year:04d}", f"{new.month:0{len(month)}d}", f"{new.day:0{len(day)}d}"]
    ordered = texts if year_first else [texts[1], texts[2], texts[0]] if month_first else texts[::-1]
    separator = next(c for c in text if not c.isdigit())
    return separator.join(ordered)


def phone(text: str, key: bytes) -> str | None:
    if not 9 <= sum(c.isdigit() for c in text) <= 15:
        return None
    country = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|00?", text)
    kept = country.end() if country else 0
    return text[:kept] + permute_text(text[kept:], key, "phone")


VALIDATED: dict[str, Callable[[str, bytes], str | None]] = {
    "ip": ip, "ymd": date, "dmy": date, "ssn": ssn, "iban": iban, "card": card, "phone": phone}
# The kinds that may end at any separator; the groups of a card number tell its end.
SHORTENED = {"iban", "phone"}
# No number with its separators is longer.
LONGEST = 45
# Words that announce a telephone number, and what may stand between them and it.
PHONE_WORD = re.compile(r"(?i)(?:tel|t[ée]l[ée]|phone|fon|fax|mobil|m[óo]vil|cell|call|handy|whatsapp|sms)[^\d]{0,20}\Z")
# More digits in a row, parted by single separators, are a table of numbers.
TABLE_DIGITS = 20


def stands_in_table(text: str, start: int, end: int) -> bool:
    """Whether the number is a part of a long row of numbers."""
    digits = 0
    for around in (text[start:end + LONGEST], text[max(0, start - LONGEST):start][::-1]):
        after_digit = True
        for c in around:
            if c.isdigit():
                digits += 1
            elif c not in " .-+()" or not after_digit:
                break
            after_digit = c.isdigit()
    return digits > TABLE_DIGITS


def is_announced(text: str, start: int, end: int) -> bool:
    """Whether a country code, a leading 0 or bracket, or a word before it makes the number a telephone number."""
    if text[start] == "+" or PHONE_WORD.search(text, max(0, start - 32), start):
        return True
    return text[start] in "(0" and not stands_in_table(text, start, end)


def readings(text: str, match: re.Match) -> Iterator[tuple[str, int, int]]:
    """The numbers that a match of ``NUMBER`` may hold, as kind, start and end, the likeliest first.

    Digits or capitals beside a number can look like a part of it, so a
    number may also end at an earlier separator or begin after one.
    """
    start, end = match.span()
    first = GROUPED.match(text, start)
    inner = (GROUPED.match(text, place.start()) for place in GROUP_START.finditer(text, start + 1, end))
    for found in (first, match, *filter(None, inner)):
        if found:
            kind, begin = found.lastgroup, found.start()
            yield kind, begin, found.end()
            if kind in SHORTENED:
                yield from ((kind, begin, i) for i in range(min(found.end() - 1, begin + LONGEST), begin, -1) if text[i] in " .-")


def pseudonymise_numbers(text: str, key: bytes) -> tuple[str, int]:
    """The text with its valid numbers and dates replaced, and how many those were."""
    pieces, done, at, count = [], 0, 0, 0
    while match := NUMBER.search(text, at):
        at = match.end()
        if match.lastgroup in ("phone", "card") and not (
                match[0].isdigit() or is_announced(text, *match.span())) and stands_in_table(text, *match.span()):
            continue
        for kind, start, end in readings(text, match):
            if kind == "phone" and not is_announced(text, start, end):
                continue
            new = VALIDATED[kind](text[start:end], key)
            if new is not None:
                pieces += text[done:start], new
                done = at = end
                count += 1
                break
    return "".join([*pieces, text[done:]]), count


def pseudonymise_text(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with its personal data replaced, and how many values that were."""
    count = 0

    def email(match: re.Match) -> str:
        nonlocal count
        count += 1
        name, _, top = match[0].rpartition(".")
        return f"{permute_text(name, key, 'email')}.{top}"

    def secret(match: re.Match) -> str:
        nonlocal count
        count += 1
        alphabets = next((hexadecimal for hexadecimal in HEX if set(match[2]) <= set(hexadecimal)), ALPHABETS)
        return match[1] + permute_text(match[2], key, "secret", alphabets)

    if not text:
        return text, 0
    if "=" in text or ":" in text:
        text = SECRET.sub(secret, text)
    if "@" in text:
        text = EMAIL.sub(email, text)
    if re.search("[0-9]", text):
        text, numbers = pseudonymise_numbers(text, key)
        count += numbers
    return text, count


def pseudonymise(docs: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """The documents, with their own columns, and pseudonyms in ``text``; null texts stay null.

    ``count`` names a further column for the number of values replaced.
    """
    secret = blake2b(key.encode()).digest()

    @F.pandas_udf("text string, n long")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([pseudonymise_text(text, secret) for text in texts], columns=["text", "n"])

    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "text"), replaced("text").alias("replaced_"))
    return rows.select(*(F.col("replaced_.text") if c == "text" else F.col(f"`{c}`") for c in docs.columns),
                       *([F.col("replaced_.n").alias(count)] if count else []))


def session_key(spark: SparkSession) -> str:
    """The pseudonym key that the session's settings name."""
    return spark.conf.get(KEY_SETTING, PLAIN_KEY)


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms, and how many values were replaced."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pseudonymise(docs.select("doc_id", "text"), session_key(spark), "n_replaced")
