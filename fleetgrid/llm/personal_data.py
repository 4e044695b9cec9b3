"""Personal data in texts: anchors found by one automaton, and small parsers that expand each.

An Aho-Corasick automaton reports the few places where something can begin or have its
middle: at-signs, the ``://`` of addresses, plus signs and digits.  From there a parser
reads the boundaries to both sides and checks the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.llm.word_tables import hold, in_slices

KINDS = ("email", "ip", "card", "phone", "account", "login")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DIGITS = frozenset("0123456789")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
WORD_END = re.compile(r"[A-Z0-9](?![A-Za-z0-9])")
ACCOUNT_SIZES = {
    country: int(listed[:2])
    for listed in (
        "15 NO", "16 BE", "18 DK FI FK FO GL NL SD", "19 MK SI", "20 AT BA EE KZ LT LU MN XK", "21 CH HR LI LV",
        "22 BG BH CR DE GB GE IE ME RS VA", "23 AE GI IL IQ OM SO SV TL", "24 AD CZ ES MD PK RO SA SE SK TN VG",
        "25 LY PT ST", "26 IS TR", "27 BI DJ FR GR IT MC MR SM", "28 AL AZ BY CY DO GT HN HU LB NI PL",
        "29 BR EG PS QA UA", "30 JO KW MU YE", "31 MT SC", "32 LC", "33 RU",
    )
    for country in listed[3:].split()
}
LOGIN = re.compile(r"[^\s/@:\"'<>]+:[^\s/@\"'<>]+@[^\s/\"'<>]+")

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in ("@", "://", "+", *DIGITS):
        found.add_word(word, word)
    found.make_automaton()
    return found


def digits_of(text: str) -> list[int]:
    return [int(x) for x in text if x in DIGITS]


def passes_luhn(digits: list[int]) -> bool:
    """Check digit of card numbers: every second digit from the right is doubled, its digits added."""
    return (sum(digits[::-2]) + sum(sum(divmod(2 * x, 10)) for x in digits[-2::-2])) % 10 == 0


def is_account(text: str) -> bool:
    """Check digits of international bank accounts: letters count from 10, the first four characters go last."""
    bare = text.replace(" ", "")
    return int("".join(str(int(x, 36)) for x in bare[4:] + bare[:4])) % 97 == 1


def account_end(text: str, start: int) -> int | None:
    """Where the bank account number that begins at ``start`` ends, if there is one.

    The country gives the length, as words in capitals or numbers may follow.  For a country without a known
    length it is the longest reading up to the end of a word whose check digits are right.
    """
    if not (m := ACCOUNT.match(text, start)):
        return None
    ends = [x.end() for x in WORD_END.finditer(text, start, m.end() + 1) if x.end() <= m.end()]
    for end in reversed(ends):
        size = len(text[start:end].replace(" ", ""))
        if size == ACCOUNT_SIZES.get(text[start : start + 2], max(size, 15)) and is_account(text[start:end]):
            return end
    return None


def find_spans(text: str) -> list[Span]:
    """(kind, start, end) of all personal data in the text, by kind as listed in ``KINDS``, then start.

    ``email``, ``ip``, ``card`` (16 to 19 digits with a valid check digit) and ``phone`` (+, 8 to 15 digits)
    don't overlap others of their kind: reading goes on after each match, also after one that fails its check.
    ``account`` is an international bank account number, ``login`` the user and password of an address.
    """
    found: list[Span] = []
    free = dict.fromkeys(KINDS, 0)
    for end, anchor in anchors().iter(text):
        at = end - len(anchor) + 1
        if anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := HOST.match(text, at + 1)):
                found.append(("email", start, m.end()))
                free["email"] = m.end()
        elif anchor == "+":
            if (m := PHONE.match(text, at)) and 8 <= len(digits_of(m[0])) <= 15:
                found.append(("phone", at, m.end()))
        elif anchor == "://":
            if m := LOGIN.match(text, end + 1):
                found.append(("login", m.start(), m.start() + m[0].rindex("@")))
        elif at == 0 or text[at - 1] not in DIGITS:
            if at >= free["ip"] and (m := IP.match(text, at)):
                free["ip"] = m.end()
                if all(len(x) <= 3 and int(x or "0") <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
                    found.append(("ip", at, m.end()))
            if at >= free["card"] and (m := CARD.match(text, at)):
                free["card"] = m.end()
                if 16 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
                    found.append(("card", at, m.end()))
            if at - 2 >= free["account"] and not (at > 2 and text[at - 3].isalnum()) and (stop := account_end(text, at - 2)):
                found.append(("account", at - 2, stop))
                free["account"] = stop
    return sorted(found, key=lambda x: (KINDS.index(x[0]), x[1]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, spans): the spans of ``find_spans`` in every whole text, in code points, ends exclusive.

    ``documents`` needs ``doc_id`` and ``text``.  Null and empty texts have no spans.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), x)) for x in find_spans(text or "")] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, spans array<struct<kind string, start long, end long>>")


def masked(text: str) -> str:
    """The text with ``<kind>`` in place of personal data; spans that overlap go together, named for the first."""
    out, last, until = [], 0, -1
    for kind, start, end in sorted(find_spans(text), key=lambda x: (x[1], -x[2])):
        if start >= until:
            out += [text[last:start], f"<{kind}>"]
        last = until = max(until, end)
    return "".join([*out, text[last:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` masked; ``n_chars``, if there, is counted anew where the text changed."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold()
        for batch in in_slices(batches):
            at = batch.schema.get_field_index("text")
            texts = pa.array([x and masked(x) for x in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, "text", texts)

    if "n_chars" not in documents.columns:
        return documents.mapInArrow(mask, documents.schema)
    old = "_".join(["length", *documents.columns])
    before = documents.withColumn(old, F.length("text"))
    schema = T.StructType([*documents.schema, T.StructField(old, T.IntegerType())])
    counted = F.length("text").cast(documents.schema["n_chars"].dataType)
    length = F.when(F.length("text") != F.col(old), counted).otherwise(F.col("n_chars"))
    return before.mapInArrow(mask, schema).withColumn("n_chars", length).drop(old)
