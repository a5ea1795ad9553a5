"""Personal data: certain spans against plain patterns, the classifier against planted cases it was never told of."""

from __future__ import annotations

import random
import re

import pytest

from lakegate.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checksum(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def certain(text: str | None) -> list[tuple]:
    def fits(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        return {"email": True, "card": 16 <= len(digits) <= 19 and checksum(digits), "phone": 8 <= len(digits) <= 15}[kind]

    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if fits(k, m.group())]


# All addresses and numbers below are made up for the tests.
ODD = [
    None, "", "a@b.com_x@c.de", "@x.y a@b a@b. a.b@c-d.e.f", "😀😀 me@mail.example 😀 1.2.3.4", "1.2.3.4.5.6.7.8.9", "256.1.1.1 001.02.3.0255",
    "4111 1111 1111 1111 4111-1111-1111-1111", "4111111111111112", "41111111111111111111111", "+1 (555) 010-9999. +1+2 345 678 90", "++12345678--9", "+1 2",
    "x" * 60000, "1" * 60000, "1 " * 30000 + "x", "a@b" + ".c" * 20000, "me@mail.example 10.0.0.1 " * 300,
]


def test_certain_spans_match_plain_patterns(spark):
    rows = [(i, text) for i, text in enumerate([*ODD, ODD[2]])]
    got = {r.doc_id: [tuple(s) for s in r.base] for r in personal.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: certain(text) for i, text in rows}


@pytest.fixture(scope="module")
def planted() -> list[tuple[int, str, bool]]:
    """Numbers and addresses, real ones and others, of which only some come with a telling word."""
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = []
    for i in range(900):
        real = rng.random() < 0.5
        if i % 3 == 0:
            value = f"({digits(3)}) {digits(3)}-{digits(4)}" if real else f"{digits(9)}"
            word = rng.choice(["call", "phone", "the", "and", "then"] if real else ["order", "invoice", "the", "and", "then"])
        elif i % 3 == 1:
            value = f"34{digits(12)}"
            value = next(value + c for c in "0123456789" if checksum(value + c) == real)
            word = rng.choice(["amex", "card", "the", "and"] if real else ["serial", "order", "the", "and"])
        else:
            real, word = True, rng.choice(["write", "mail", "the", "and"])
            value = f"jo{digits(2)} (at) mail{digits(1)} dot com".replace(" dot ", rng.choice([" dot ", "."]))
        rows.append((i, f"some words before {word} {value} , and some more", real))
    return rows


def test_classifier_finds_planted_cases(spark, planted):
    found = personal.find(spark.createDataFrame([r[:2] for r in planted], "doc_id long, text string")).collect()
    got = {r.doc_id: len(r.spans) > 0 for r in found}
    assert not any(r.base for r in found)
    assert sum(got[i] == real for i, _, real in planted) >= 0.95 * len(planted)


def test_added_spans_keep_certain_ones_and_never_overlap(spark, planted):
    rows = [(i, f"me@mail.example {text} +1 555 010 9999") for i, text, _ in planted[:60]]
    for r in personal.find(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert set(r.base) <= set(r.spans) and [s.kind for s in r.spans] == sorted((s.kind for s in r.spans), key=personal.KINDS.index)
        ordered = sorted(r.spans, key=lambda s: s.start)
        assert all(a.end <= b.start for a, b in zip(ordered, ordered[1:]))


def test_reliabilities_follow_agreement():
    """A labeler that votes at random does not sway two that agree."""
    counts = {("phone", "1-11"): 400, ("phone", "1-10"): 400, ("phone", "0-01"): 400, ("phone", "0-00"): 400}
    found = personal.reliabilities(counts)
    assert found["phone", "1-10"] > 0.9 and found["phone", "0-01"] < 0.1


def test_no_rows_and_no_candidates(spark):
    assert personal.find(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "plain words"), (1, None)]
    assert [list(r.spans) for r in personal.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [[], []]
