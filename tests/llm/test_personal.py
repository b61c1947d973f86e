import random
import re

import pytest

from tests.llm.corpus import ODD_TEXTS, documents, words
from tillroll.llm import personal

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain_spans(text):
    """Matches of the plain patterns that their range or checksum confirms."""
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and all(int(part) <= 255 for part in match[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                found.append((kind, match.start(), match.end()))
    return found


def spans(spark, texts):
    rows = personal.find_personal_data(documents(spark, texts)).collect()
    return {r.doc_id: r.spans for r in rows}


def test_certain_spans_equal_a_plain_search(spark):
    # All addresses and numbers are made up for the test.
    parts = ["a.b", "@", "@x.org", "x-1.example", ".", ".7", "_", "+", "+1 (555) 010-1234", "4111 1111 1111 1111",
             "4111111111111111", "12", " ", "  ", "-", "300.1.2.3", "10.0.0.255", "é", "👩", "\n", "x", "0", "(", ")"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(1500)] + ODD_TEXTS
    found = spans(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        certain = [(s.kind, s.start, s.end) for s in found[i] if s.certain and s.kind in PATTERNS]
        assert certain == plain_spans(text or ""), text


@pytest.mark.parametrize("text,kind,match", [  # made up for the test
    ("my card is 378282246310005 thanks", "card", "378282246310005"),
    ("order 378282246310005 shipped", None, ""),
    ("my card is 378282246310006 thanks", None, ""),
    ("phone: 555-010-1234", "phone", "555-010-1234"),
    ("item 555-010-1234", None, ""),
    ("pay to GB82 WEST 1234 5698 7654 32 today", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("pay to GB83 WEST 1234 5698 7654 32 today", None, ""),
])
def test_checksums_and_nearby_words_decide_doubtful_matches(spark, text, kind, match):
    found = spans(spark, [text])[0]
    assert [(s.kind, text[s.start:s.end]) for s in found] == ([(kind, match)] if kind else [])


def test_very_long_texts_and_very_many_matches(spark):
    many = "a@b.org 1.2.3.4 " * 2500
    found = spans(spark, ["x" * 400_000, "1" * 400_000, "a@b" + ".c" * 100_000, many, words(1, 50_000)])
    assert [len(found[i]) for i in range(5)] == [0, 0, 1, 5000, 0]
    assert [(s.kind, s.start, s.end) for s in found[3]] == plain_spans(many)


def test_empty_table(spark):
    assert personal.find_personal_data(documents(spark, ["a@b.org"]).where("false")).count() == 0
