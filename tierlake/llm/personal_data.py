"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.common import batch, map_batches

#: Kinds whose pattern and checks decide alone, then kinds that also need a score.
PLAIN_KINDS = ("email", "ip", "card", "phone")
SCORED_KINDS = ("iban", "local_phone", "national_id", "secret")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: it could have started before it.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
# Only secrets can do without these.
_DIGIT_OR_AT = re.compile(r"[0-9@]")

# Pattern, words that speak for the kind nearby, score without them; a span needs 0.5.
_SCORED = {
    "iban": (re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), ("iban", "account", "konto", "bank"), 0.8),
    "local_phone": (re.compile(r"(?<![0-9+])\(?\b[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b"), ("phone", "tel", "call", "fax", "mobile"), 0.3),
    "national_id": (re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), ("ssn", "social security", "tax id"), 0.5),
    "secret": (re.compile(r"\bAKIA[A-Z0-9]{16}\b|\b(?i:password|passwd|token|secret|api_key)\s{0,3}[=:]\s{0,3}\"?[^\s\"]{8,}"), ("key", "login", "token", "password"), 0.6),
}
_NEARBY, _NEARBY_GAIN, _ENOUGH = 40, 0.3, 0.5


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = "".join(str(2 * int(d)) for d in digits[-2::-2])
    return (sum(map(int, doubled)) + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(code: str) -> bool:
    """Whether an account number passes the ISO 7064 mod-97 check."""
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1  # no address spans a second @
        at = text.find("@", done)


def _account_numbers(text: str, pattern: re.Pattern) -> Iterator[re.Match]:
    """Account numbers that pass their check, without words that follow in the same form."""
    found = pattern.search(text)
    while found:
        end = found.end()
        while end > found.start() and not _checked("iban", text[found.start() : end]):
            end = text.rfind(" ", found.start(), end)
        if end > found.start():
            yield pattern.fullmatch(text, found.start(), end)
        # After a failure only the first group is passed over: the next may start a number.
        found = pattern.search(text, max(end, found.start() + 4))


def _checked(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))
    digits = _NOT_DIGIT.sub("", found)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return kind != "iban" or 15 <= len(found.replace(" ", "")) <= 34 and mod_97(found)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of the personal data in a text, by kind, then position."""
    spans, scored = [], {"secret": _SCORED["secret"]}
    if _DIGIT_OR_AT.search(text):
        spans, scored = [("email", a, b, 1.0) for a, b in _emails(text)], _SCORED
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            spans += [(kind, m.start(), m.end(), 1.0) for m in pattern.finditer(text) if _checked(kind, m[0])]
    for kind, (pattern, hints, score) in scored.items():
        for m in _account_numbers(text, pattern) if kind == "iban" else pattern.finditer(text):
            near = text[max(0, m.start() - _NEARBY) : m.end() + _NEARBY].lower()
            total = min(1.0, score + _NEARBY_GAIN * any(hint in near for hint in hints))
            if total >= _ENOUGH and _checked(kind, m[0]):
                spans.append((kind, m.start(), m.end(), total))
    return spans


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("spans", _SPANS)])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = [
            [dict(zip(("kind", "start", "end", "score"), span, strict=True)) for span in find_spans(text.as_py())]
            for text in b.column(1)
        ]
        yield batch(_SCHEMA, b.column(0), found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every row: the personal data in the whole text.

    A span has its kind, its code-point positions (end exclusive) and a
    score.  Kinds of ``PLAIN_KINDS`` score 1; those of ``SCORED_KINDS`` need
    enough evidence from their form, checksum and nearby words.  A null or
    empty text has no spans; repeated rows are searched one by one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(
        texts, _search, "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>"
    )
