"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass finds the places where personal data can be: at-signs,
plus signs, digits, URL schemes and words that announce an identifier.  A small
parser per kind then expands the anchor to the value's boundaries and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.llm.texts import map_slices
from screenlab.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
CUES = ("account", "acct", "iban", "passport", "ssn", "api_key", "apikey", "password", "secret", "token")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMERIC = re.compile(r"[0-9][0-9 .-]*")
# Starts with a whole number and never gives digits back, so long numbers are read once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
IDENTIFIER = re.compile(r"(?:[ \t]*(?:no|number|nr|id)\b\.?)?[ \t]*[:=#]?[ \t]*[\"']?([A-Za-z0-9][A-Za-z0-9_-]{5,})")

Span = tuple[int, int, int]


def build_anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for character in "@+0123456789":
        anchors.add_word(character, character)
    anchors.add_word("://", "://")
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            anchors.add_word(form, "cue")
    anchors.make_automaton()
    return anchors


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def in_byte(part: str) -> bool:
    significant = part.lstrip("0")
    return len(significant) < 4 and int(significant or 0) < 256


def digits_of(value: str) -> str:
    return "".join(filter(str.isdecimal, value))


def numbers(text: str, start: int, stop: int) -> Iterator[Span]:
    """IP addresses and card numbers in a run of digits, dots, spaces and dashes."""
    for found in ADDRESS.finditer(text, start, stop):
        if all(map(in_byte, found[0].split("."))):
            yield found.start(), 1, found.end()
    for found in CARD.finditer(text, start, stop):
        number = digits_of(found[0])
        if 14 <= len(number) <= 19 and luhn(number):
            yield found.start(), 2, found.end()


def find_spans(anchors: ahocorasick.Automaton, text: str) -> list[Span]:
    """All spans as (start, kind's place in KINDS, end), in code points and in order.
    Spans of one kind never overlap."""
    spans: list[Span] = []
    past_number = past_email = past_account = 0
    for last, anchor in anchors.iter(text):
        if anchor == "@":
            start = last
            while start > past_email and text[start - 1] in LOCAL:
                start -= 1
            if start < last and (domain := DOMAIN.match(text, last + 1)):
                past_email = domain.end()
                spans.append((start, 0, past_email))
        elif anchor == "+":
            if (found := PHONE.match(text, last)) and 10 <= len(digits_of(found[0])) <= 15:
                spans.append((last, 3, found.end()))
        elif anchor == "://":
            if found := LOGIN.match(text, last + 1):
                spans.append((found.start(), 4, found.end()))
        elif anchor == "cue":
            found = IDENTIFIER.match(text, last + 1)
            if found and found.start(1) >= past_account and len(digits_of(found[1])) >= 4:
                past_account = found.end(1)
                spans.append((found.start(1), 5, past_account))
        elif last >= past_number:
            past_number = NUMERIC.match(text, last).end()
            if past_number - last >= 7:
                spans.extend(numbers(text, last, past_number))
    return sorted(spans)


def redact(text: str, spans: list[Span]) -> str:
    """Replace every span by its kind in angle brackets; overlapping spans become one."""
    out, past = [], 0
    for start, kind, end in spans:
        if start >= past:
            out += text[past:start], f"<{KINDS[kind]}>"
        past = max(past, end)
    return "".join([*out, text[past:]])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``spans`` (kind, start, end) and the ``redacted`` text.

    Only ``doc_id`` and ``text`` are read.  One row per input row, repeated rows
    included; a null text has no spans and stays null.
    """
    automata: list[ahocorasick.Automaton] = []
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not automata:
            automata.append(build_anchors())
        texts = batch.column("text").to_pylist()
        found = [find_spans(automata[0], text or "") for text in texts]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"),
             pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in row] for row in found], kind),
             pa.array([redact(t, row) if row else t for t, row in zip(texts, found)], pa.string())],
            ["doc_id", "spans", "redacted"])

    return map_slices(documents.select(F.col("doc_id").cast("long"), "text"), work,
                      "doc_id long, spans array<struct<kind: string, start: long, end: long>>, redacted string")


def redact_texts(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with the personal data in ``text`` replaced by its kind."""
    automata: list[ahocorasick.Automaton] = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not automata:
            automata.append(build_anchors())
        column = batch.column("text")
        texts = [text and redact(text, find_spans(automata[0], text)) for text in column.to_pylist()]
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, column.type))

    return map_slices(documents, work, documents.schema)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents")).drop("redacted")
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(spans, s -> s.kind in ('email', 'ip', 'card', 'phone'))"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(F.expr(written.format(base)), 256).alias("base_sha256"), F.expr(written.format("spans")).alias("spans"))
