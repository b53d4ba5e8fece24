"""Spans found from anchors must equal those of plain patterns over whole texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

from screenlab.llm.personal_data import (ADDRESS, BASE_KINDS, build_anchors, find_personal_data, find_spans, luhn,
                                         personal_data_report)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    out = []
    for place, kind in enumerate(BASE_KINDS):
        for found in re.finditer(PATTERNS[kind], text):
            digits = re.sub(r"[^0-9]", "", found[0])
            good = {"email": True, "ip": all(int(p) < 256 for p in found[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                out.append((found.start(), place, found.end()))
    return sorted(out)


def test_base_spans_equal_plain_patterns():
    draw, anchors = random.Random(5), build_anchors()
    # Made-up fragments around the boundaries of every kind.
    parts = ["a", "b.c", "@", "@x.org", ".", "-", " ", "+", "1", "22", "255", "256", "0", "4111 1111 1111 1111", "(", "é",
             "1.2.3.4", "+49 170 1234567", "token=", "://", "\n", "378282246310005"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert [s for s in find_spans(anchors, text) if s[1] < 4] == plain_spans(text), text


def test_report_over_documents(spark, sf_small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = personal_data_report(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain_spans(texts[row.doc_id])
        written = ",".join(f"{BASE_KINDS[k]}:{s}:{e}" for s, k, e in want)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert row.n_email == sum(k == 0 for _, k, _ in want)


def test_added_kinds_and_redaction(spark):
    # Made-up credentials.
    texts = ["see ftp://joe:pw1@host/x and token = \"a1b2c3d4\"", "mail a@b.org now", None, "", "x" * 300_000 + " 1.2.3.4"]
    frame = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in find_personal_data(frame).collect()}
    assert rows[0].redacted == "see ftp://<login>@host/x and token = \"<account>\""
    assert rows[1].redacted == "mail <email> now"
    assert rows[2].redacted is None and rows[2].spans == [] and rows[3].redacted == ""
    assert rows[4].redacted.endswith("x <ip>")
    assert find_personal_data(frame.limit(0)).count() == 0


def test_addresses_in_long_numbers():
    draw = random.Random(3)
    plain = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
    for _ in range(3000):
        text = "".join(draw.choices("0123..", k=draw.randint(0, 40)))
        assert [m.span() for m in ADDRESS.finditer(text)] == [m.span() for m in plain.finditer(text)]
    start = time.time()
    assert find_spans(build_anchors(), "1" * 1_000_000 + " 10.0.0.1")[-1][:2] == (1_000_001, 1)
    assert time.time() - start < 20
