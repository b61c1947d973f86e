import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, documents, words
from tillroll.llm import infilling

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def plain_reordering(doc_id, text):
    """Units, form and output, by cutting the list of all units."""
    units = re.findall(UNIT, text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    draw = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted(d % (len(units) + 1) for d in draw[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    if not text or any(mark in text for mark in infilling.MARKS) or draw[2] % 100 >= 50:
        return len(units), "plain", text
    if draw[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_reordering_equals_a_plain_version_and_can_be_undone(spark):
    draw = random.Random(2)
    marks = ["<", "<S", "<P", "P>", "<M>", ">", "é", "日本", "👩‍👧", " ", "\n", "\x0b", " ", "word"]
    texts = [*ODD_TEXTS * 6, *("".join(draw.choices(marks, k=draw.randint(1, 9))) for _ in range(600)),
             *(words(i, 300 * i) for i in range(30))]
    done = infilling.reorder_for_infilling(documents(spark, texts))
    back = infilling.restore_text(F.col("output"), F.col("form"))
    rows = done.withColumn("back", back).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "spm", "psm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.output) == plain_reordering(r.doc_id, text)
        assert r.back == text
        if r.form == "psm":
            assert r.output.index("<S>") == 3 + r.prefix_chars
        if r.form != "plain":
            assert len(r.output) - r.output.index("<M>") == 3 + r.middle_chars


@pytest.mark.parametrize("block", [1, 3, 64, 4096])
def test_unit_tree_finds_every_unit(block):
    text = "\n one  twoé 日本語\t👩‍👧 x" + "y" * 70 + " z " * 40
    tree = infilling.UnitTree(text.encode(), block)
    units = re.findall(UNIT, text)
    assert tree.units == len(units)
    assert [tree.characters_before_end(i) for i in range(len(units) + 1)] == [
        len("".join(units[:i])) for i in range(len(units) + 1)]


def test_empty_table(spark):
    assert infilling.reorder_for_infilling(documents(spark, ["a"]).where("false")).count() == 0
