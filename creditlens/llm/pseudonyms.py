"""Format-preserving pseudonyms for personal numbers, dates and addresses in text."""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from ipaddress import IPv4Address
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import documents

ROUNDS = 10
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
KINDS = ("email", "iban", "date", "ip", "ssn", "phone", "card")
PATTERNS = {
    # starts only where no name character stands before it, so a long run of letters is read once
    "email": r"(?<![\w.%+-])[_.%+-]*+[^\W_][\w.%+-]*+@(?:[\w-]+\.)+[^\W\d_]{2,}",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
    "date": r"(?<![\d./-])(?:\d{4}([-/.])\d{2}\1\d{2}|\d{2}([-/.])\d{2}\2\d{4})(?!\d|[./-]\d)",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!\d|-\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[\x20.-]?\(?\d{2,4}\)?(?:[\x20.-]?\d{2,4}){2,3}|\(\d{3}\)\x20?\d{3}[-.]\d{4}|\d{3}[-.]\d{3}[-.]\d{4})(?!\d|-\d)",
    "card": r"(?<![\w-])\d(?:[\x20-]?\d){12,18}(?!\w|-\d)",
}
#: Parts of a longer match that are tried on their own.  Card numbers must be undivided or in the groups printed on
#: cards: nearly every long row of small numbers has some part that passes the Luhn check.
PARTS = {
    "iban": r"[A-Z]{2}\d{2}[A-Z0-9\x20]+",
    "card": r"\d{13,19}|\d{4}([\x20-])(?:\d{4}\1\d{4}\1\d{4}(?:\1\d{1,3})?|\d{6}\1\d{4,5}|\d{3}\1\d{3}\1\d{3})",
}


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Keyed permutation of 0 .. size - 1: an alternating Feistel network, walked until back in range."""
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    while True:
        left, right = divmod(value, right_size)
        for i in range(ROUNDS):
            seen, into = (right, left_size) if i % 2 == 0 else (left, right_size)
            mixed = int.from_bytes(blake2b(f"{kind}:{size}:{i}:{seen}".encode(), key=key, digest_size=64).digest(), "big") % into
            if i % 2 == 0:
                left = (left + mixed) % left_size
            else:
                right = (right + mixed) % right_size
        value = left * right_size + right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str) -> str:
    """Permute all digits and letters of ``text`` together, each within its own alphabet; the rest stays."""
    of = [next((a for a in ALPHABETS if c in a), "") for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, of, strict=True):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    if size == 1:
        return text
    value, out = permute(value, size, key, kind), []
    for c, alphabet in zip(reversed(text), reversed(of), strict=True):
        if alphabet:
            value, at = divmod(value, len(alphabet))
            c = alphabet[at]
        out.append(c)
    return "".join(reversed(out))


def pseudonym(kind: str, found: str, key: bytes) -> str | None:
    """Replacement of a found value in its own format, or null when it fails the kind's validation.

    Dates must exist (1900 to 2099), cards must satisfy the Luhn check, bank account numbers their
    mod-97 check, addresses their ranges; replacements satisfy the same checks.  A value written in
    two ways (card digits with or without spaces, a date in another order) gets the same pseudonym.
    """
    digits = re.sub(r"\D", "", found)
    if kind == "email":
        name, _, domain = found.rpartition("@")
        return f"{permute_text(name, key, kind)}@{domain}"
    if kind == "date":
        return _date(found, key)
    if kind == "ip":
        if any(int(part) > 255 for part in found.split(".")):
            return None
        value = int.from_bytes(bytes(map(int, found.split("."))), "big")
        return str(IPv4Address(permute(value, 1 << 32, key, kind)))
    if kind == "ssn":
        valid = re.compile(r"(?!000|666|9)\d{3}(?!00)\d{2}(?!0000)\d{4}")
        if not valid.fullmatch(digits):
            return None
        while not valid.fullmatch(digits := permute_text(digits, key, kind)):
            pass
        return _refill(found, digits)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)|", found)[0]
        national = re.sub(r"\D", "", found[len(country):])
        return country + _refill(found[len(country):], permute_text(national, key, kind)) if len(national) >= 7 else None
    if kind == "card":
        if _luhn(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        payload = permute_text(digits[:-1], key, kind)
        return _refill(found, payload + _luhn(payload))
    plain = found.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _mod97(plain) != 1:
        return None
    account = permute_text(plain[4:], key, plain[:2])
    return _refill(found, f"{plain[:2]}{98 - _mod97(f'{plain[:2]}00{account}'):02d}{account}")


def replace_private(text: str | None, key: bytes) -> tuple[str | None, Counter]:
    """``text`` with every validated value replaced, and how many there were of each kind.

    Kinds are searched in the order of ``KINDS``.  What one kind has replaced is closed to the next ones, so no value
    is replaced twice.
    """
    counts: Counter = Counter()
    if not text:
        return text, counts
    replaced, left = [], text
    numbers = re.search(r"\d\D{0,2}\d", text)
    for kind in KINDS:
        if numbers if kind != "email" else "@" in text:
            found = list(_values(kind, left, key))
            if found:
                counts[kind] = len(found)
                replaced += found
                left = _with(left, [(start, end, "_" * (end - start)) for start, end, _ in found])
    return _with(text, sorted(replaced)), counts


def _values(kind: str, text: str, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and pseudonym of every valid value; where a match is invalid, its parts between separators are tried."""
    pattern, at = re.compile(PATTERNS[kind]), 0
    while match := pattern.search(text, at):
        at = match.end()
        for start, end in _parts(kind, text, match) if kind in PARTS else [match.span()]:
            if (new := pseudonym(kind, text[start:end], key)) is not None:
                yield start, end, new
                at = end
                break


def _with(text: str, changes: list[tuple[int, int, str]]) -> str:
    """``text`` with some stretches, given in order, replaced."""
    out, at = [], 0
    for start, end, new in changes:
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]])


def pseudonymised(text: Column, key: bytes) -> Column:
    """``replace_private`` over a text column: struct of ``text`` and a count for each kind."""

    @F.pandas_udf("text string, " + ", ".join(f"{kind} long" for kind in KINDS))
    def run(texts: pd.Series) -> pd.DataFrame:
        done = [replace_private(t, key) for t in texts]
        return pd.DataFrame({"text": pd.Series([t for t, _ in done], dtype=object), **{k: pd.Series([c[k] for _, c in done], dtype="int64") for k in KINDS}})

    return run(text)


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonym job: every text with its personal values replaced, and their counts.

    The key is the session's ``spark.creditlens.pseudonymKey``; keep it secret and the same to link
    values between runs.  Without it each call draws its own.  A null text stays null and an empty one empty;
    null ids and repeated rows are kept, each with its text; an empty table gives an empty one.
    """
    setting = spark.conf.get("spark.creditlens.pseudonymKey", None)
    key = blake2b(setting.encode()).digest() if setting else secrets.token_bytes(64)
    done = documents(spark, data_dir).select("doc_id", pseudonymised(F.col("text"), key).alias("done"))
    return done.select("doc_id", "done.text", *(F.col(f"done.{kind}").alias(f"n_{kind}") for kind in KINDS))


def _parts(kind: str, text: str, match: re.Match) -> Iterator[tuple[int, int]]:
    """Start and end of a match, then of its shorter and later parts; a later one may reach past the match."""
    yield match.span()
    for first in re.finditer(r"(?<![^\W_])\w", match[0]):
        start = match.start() + first.start()
        if longest := re.compile(PATTERNS[kind]).match(text, start):
            for end in reversed([start + m.end() for m in re.finditer(r"\w(?!\w)", longest[0])]):
                if re.fullmatch(PARTS[kind], text[start:end]):
                    yield start, end


def _date(found: str, key: bytes) -> str | None:
    mark = re.search(r"\D", found)[0]
    for order in ("%Y{0}%m{0}%d",) if found.index(mark) == 4 else ("%d{0}%m{0}%Y", "%m{0}%d{0}%Y"):
        try:
            day = dt.datetime.strptime(found, order.format(mark)).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date") + FIRST_DAY
            return dt.date.fromordinal(new).strftime(order.format(mark))
    return None


def _refill(found: str, characters: str) -> str:
    """``found`` with its letters and digits replaced in turn; separators stay."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in found)


def _luhn(payload: str) -> str:
    doubled = (int(c) * (2 - i % 2) for i, c in enumerate(reversed(payload)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _mod97(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97
