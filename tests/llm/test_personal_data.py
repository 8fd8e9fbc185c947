"""Fixed formats of personal data against plain regular expressions, and very
long texts.  All numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rivulet.llm.personal_data import find_personal_data, redacted
from rivulet.llm.toxicity import GRAMMAR, INSULT, NEGATION, OTHER

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def is_valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    found = [(m.start(), list(PLAIN).index(k), m.end(), k) for k, p in PLAIN.items() for m in re.finditer(p, text) if is_valid(k, m[0])]
    return [(start, kind, end) for start, _, end, kind in sorted(found)]


def test_formats_equal_plain_patterns(spark):
    draw = random.Random(1)
    parts = ["+1 202 555 0100", "4111 1111 1111 1111", "4111-1111-1111-1112", "a.b@c.de", "@", ".", "1.2.3.4", "1.2.3.400", "é😀", "\x01", "7", "-", "x", "\n"]
    texts = ["".join(p + draw.choice(["", " ", " ", ", "]) for p in draw.choices(parts, k=draw.choice([5, 60, 700]))) for _ in range(60)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.start, s.kind, s.end) for s in r.base] for r in found} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_a_text_with_very_many_numbers(spark):
    text = " ".join(f"call +1 202 555 {i % 10_000:04}," for i in range(30_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = df.join(find_personal_data(df).drop("text_hash"), "doc_id").select("base", redacted(F.col("text"), F.col("base")).alias("clean")).first()
    expected = [s for s in plain_spans(text) if s[1] == "phone"]
    assert [(s.start, s.kind, s.end) for s in found.base if s.kind == "phone"] == expected
    assert found.clean == " ".join(["call <PHONE>,"] * 30_000)


def test_a_negation_reaches_three_words():
    def negated(words_between: int) -> int:
        state = 0
        for symbol in [NEGATION, *[OTHER] * words_between, INSULT]:
            state = GRAMMAR.moves[state, symbol]
        return GRAMMAR.tag[state][1]

    assert [negated(n) for n in range(4)] == [1, 1, 1, 0]
