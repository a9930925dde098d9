"""Personal data in plain and in disguised form, with spans in the original text.

Plain identifiers are matched in the text itself.  Then a transducer rewrites disguises
(look-alike letters and foreign digits, digits spelled as words, "at" and "dot" written out)
and notes for every piece of its output which source characters it came from.  Identifiers
found in the rewritten text are mapped back, and those that overlap no plain one are added.

A null text counts as empty.  Long texts cost time in proportion to their length.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsentry.llm.top_level_domains import TOP_LEVEL_DOMAINS
from logsentry.llm.work import text_of
from logsentry.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits does, so no run is scanned twice.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of the identifiers that stand openly in a text, in order."""
    found, after = [], 0
    if "@" in text:
        for host in HOST.finditer(text):
            before = text[after:host.start()]
            name = len(before) - len(before.rstrip(LOCAL))
            if name:
                found.append((host.start() - name, 0, host.end()))
                after = host.end()
            else:
                after = max(after, host.start() + 1)
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(c.isdecimal() for c in match[0]) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


#: Letters of other scripts that look like Latin ones.
LOOK_ALIKE = str.maketrans(
    "аеорсухіјѕԁοανАВЕКМНОРСТХ",
    "aeopcyxijsdoavABEKMHOPCTX")
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
#: White space counts from its first character on, so that a long run of it is read once.
_SPACE = r"(?<!\s)\s+"
_AT = rf"(?:{_SPACE})?[(\[{{<]\s*(?:at|@)\s*[)\]}}>]\s*"
_DOT = rf"(?:{_SPACE})?[(\[{{<]\s*(?:dot|\.)\s*[)\]}}>]\s*|{_SPACE}dot\s+"
_ENDING = "(?:" + "|".join(sorted(TOP_LEVEL_DOMAINS)) + r")\b"
#: Pieces that the transducer rewrites.  A bare " at " counts only before a host whose dots are
#: written out and which ends in a top-level domain, for both words are ordinary ones.
DISGUISE = re.compile(
    rf"(?P<digits>(?<!\w)(?:plus\s+)?{_WORD}(?:[\s,-]{{1,3}}(?:{_WORD}|[0-9](?![0-9])))+(?!\w))"
    rf"|(?P<at>{_AT}|{_SPACE}at\s+(?=[A-Za-z0-9-]{{1,63}}(?:(?:{_DOT})[A-Za-z0-9-]{{1,63}}){{0,125}}(?:{_DOT}){_ENDING}))"
    rf"|(?P<dot>(?<=\w)(?:{_DOT})(?=\w))", re.I)
#: What every disguise of the written-out kind contains, found much faster than the disguise itself.
HINT = re.compile(rf"dot|[(\[{{<]\s*(?:at|@|\.)|{_WORD}[\s,-]{{1,3}}(?:{_WORD}|[0-9])", re.I)
FOREIGN = re.compile(r"[Ͱ-ԯ؀-෿฀-࿿က-῿＀-￯]|[\U0001d400-\U0001d7ff]")
_DIGIT = re.compile(rf"{_WORD}|[0-9]", re.I)


def _letter(char: str) -> str:
    """The plain form of one character, always one character long."""
    if char.isdecimal():
        return str(unicodedata.decimal(char))
    plain = unicodedata.normalize("NFKC", char)
    return (plain if len(plain) == 1 else char).translate(LOOK_ALIKE)


def rewrite(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The text without disguises, and its pieces: ``(output start, source start, source end, verbatim)``."""
    plain = text if text.isascii() else FOREIGN.sub(lambda m: _letter(m[0]), text)
    parts, pieces, size, at = [], [], 0, 0

    def add(part: str, start: int, end: int, verbatim: bool) -> None:
        nonlocal size
        if part:
            parts.append(part)
            pieces.append((size, start, end, verbatim))
            size += len(part)

    for match in DISGUISE.finditer(plain):
        add(plain[at:match.start()], at, match.start(), True)
        if match.lastgroup == "digits":
            if match[0][:4].lower() == "plus":
                add("+", match.start(), match.start() + 4, False)
            for digit in _DIGIT.finditer(plain, match.start(), match.end()):
                add(DIGIT_WORDS.get(digit[0].lower(), digit[0]), *digit.span(), False)
        else:
            add("@" if match.lastgroup == "at" else ".", *match.span(), False)
        at = match.end()
    add(plain[at:], at, len(text), True)
    return "".join(parts), pieces


def hidden_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans of identifiers that only show once disguises are rewritten."""
    if not HINT.search(text) and (text.isascii() or not FOREIGN.search(text)):
        return []
    shown, pieces = rewrite(text)
    if shown == text:
        return []
    starts, found = [p[0] for p in pieces], []

    def source(position: int, end: bool) -> int:
        out, start, stop, verbatim = pieces[bisect_right(starts, position) - 1]
        if verbatim:
            return start + position - out + end
        return stop if end else start

    for start, kind, end in plain_spans(shown):
        a, b = source(start, False), source(end - 1, True)
        if not any(x < b and a < y for x, _, y in plain):
            found.append((a, kind, b))
    return found


def _scan(text: str) -> tuple[list[str], list[str]]:
    base = plain_spans(text)
    every = sorted(base + hidden_spans(text, base))
    return tuple([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans] for spans in (base, every))


def _found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([_scan(text) for text in texts], columns=["plain", "every"])


def find_personal_data(docs: DataFrame, text: str, into: str = "pii") -> DataFrame:
    """Add ``into``: a struct of the plain spans and of all spans, each as ``kind:start:end``.

    Spans count characters, the end is exclusive, and they are in order of start and kind.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(into, F.pandas_udf(_found, "plain array<string>, every array<string>")(text_of(text)))


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s.startswith(f"{kind}:"))).cast("long")
