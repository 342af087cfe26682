"""Find and mask personal data: patterns propose spans, checksums confirm them,
and words standing near a span adjust how sure the finder is."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm.textbytes import short_batches
from quern.sources.tables import read_table

#: Kinds found by shape and checksum alone, in reporting order.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that are only reported when their score reaches ``MIN_SCORE``.
SCORED_KINDS = ("iban", "ssn")
KINDS = BASE_KINDS + SCORED_KINDS
MIN_SCORE = 0.6

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9]*+(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SSN = re.compile(r"[0-9][0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

#: Score before context, and how far one supporting word nearby raises it.
_PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.7, "ssn": 0.4}
_SUPPORT = 0.25
_WINDOW = 40
_CONTEXT = {
    "email": re.compile(r"mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|master|credit|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|call|tel\b|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
    "ssn": re.compile(r"ssn|social security", re.I),
}


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text hold data of one kind."""

    start: int
    end: int
    kind: str
    score: float


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod97_valid(account: str) -> bool:
    """Whether an account number in international form passes its modulo-97 check."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, found from each ``@`` so plain text is never tried."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            yield found.span()
            done = found.end()
        at = text.find("@", max(done, at + 1))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Each four numbers in a row, joined by single dots, none above 255."""
    for run in _DOTTED.finditer(text):
        if run[0].count(".") < 3:
            continue
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn_valid(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for m in _IBAN.finditer(text):
        inside = m.start() and text[m.start() - 1].isalnum()
        if not inside and len(plain := m[0].replace(" ", "")) <= 34 and mod97_valid(plain):
            yield m.span()


def _security_numbers(text: str) -> Iterator[tuple[int, int]]:
    for m in _SSN.finditer(text):
        inside = m.start() and text[m.start() - 1] in "0123456789-"
        if not inside and m[0][0] != "9" and m[0][:3] not in ("000", "666"):
            yield m.span()


_FINDERS = {
    "email": _emails,
    "ip": _addresses,
    "card": _cards,
    "phone": _phones,
    "iban": _accounts,
    "ssn": _security_numbers,
}


def find_spans(text: str | None) -> list[Span]:
    """All spans of one text, by start and then kind. Null counts as empty."""
    found = []
    for kind in KINDS if text else ():
        for start, end in _FINDERS[kind](text):
            around = text[max(0, start - _WINDOW) : start] + " " + text[end : end + _WINDOW]
            score = min(1.0, _PRIOR[kind] + _SUPPORT * bool(_CONTEXT[kind].search(around)))
            if kind in BASE_KINDS or score >= MIN_SCORE:
                found.append(Span(start, end, kind, round(score, 2)))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def mask_spans(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if not spans:
        return text
    out, done = [], 0
    for s in spans:
        if s.start >= done:
            out += [text[done : s.start], f"<{s.kind.upper()}>"]
        done = max(done, s.end)
    return "".join(out) + text[done:]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: the id, ``found`` (kind, start, end, score per span) and the ``masked`` text.

    Each row is judged on its own whole text, so repeated rows give repeated
    results; null and empty texts have no spans and stay as they are. Other
    columns are ignored.
    """
    short_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, found array<struct<kind:string,start:bigint,end:bigint,score:double>>, masked string"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [find_spans(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "found": [[{"kind": s.kind, "start": s.start, "end": s.end, "score": s.score} for s in x] for x in spans],
                    "masked": [mask_spans(t, x) for t, x in zip(batch["text"], spans, strict=True)],
                }
            )

    return rows.mapInPandas(scan, schema).withColumnRenamed("id", id_col)


def mask_personal_data(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """The rows of ``docs`` with personal data in ``text_col`` masked and ``length_col`` (if there) brought up to date."""
    short_batches(docs.sparkSession)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [mask_spans(t, find_spans(t)) for t in batch[text_col].to_pylist()]
            place = batch.schema.get_field_index(text_col)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    masked = docs.mapInArrow(mask, docs.schema)
    if length_col not in docs.columns:
        return masked
    changed = F.when(F.col(text_col).isNull(), F.col(length_col)).otherwise(F.length(text_col))
    return masked.withColumn(length_col, changed.cast(docs.schema[length_col].dataType))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many addresses, IPs, cards and phone numbers its whole text
    holds, a digest of exactly where those stand, and every span found."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
