"""Products found from descriptions: made-up lines with known answers, and held-out quality."""

from tests.conftest import tables_dir
from tillroll.models import barcodes
from tillroll.plans.base import Tables
from tillroll.sources import ITEMS_SCHEMA


def test_hashes_of_texts_with_one_character_less():
    for text in ("milk", "aab", "crème🙂", "x", "ab" * 3000):
        dropped = barcodes.text_hashes(text)[1:]
        assert len(dropped) == len({text[:i] + text[i + 1:] for i in range(len(text))})
        assert barcodes.text_hashes(text)[0] in barcodes.text_hashes(text + "!")[1:]
    assert set(barcodes.text_hashes("abc")[1:]) == {barcodes.text_hashes(s)[0] for s in ("bc", "ac", "ab")}


def test_matches_of_made_up_lines(spark, scratch_dir):
    learned = [("Oat Milk 1 L", "1")] * 5 + [("Rye Bread", "2"), ("Bean Soup", "3"), ("Bean Soup", "4"), ("", "5"), ("", "1"),
                                             ("Black Tea 10", "6"), ("Black Tea 20", "7"), ("Gren Soap", "8")]
    wanted = {"Oat Milk 1 L": "1", "OAT MILK 1L": "1", "Oat Mlk 1 L": "1", "Rye Bread ; SAVE NOW " + "x" * 3000: "2",
              "Rye Breads": "2", "Bean Soup": None, "": None, "Black Tea 0": None, "Black Tea 30": None,
              "Green Soap": "8", "Rye": None, "Rye Brd": None}
    rows = [("r5", i, b, d, None, 1.0, None) for i, (d, b) in enumerate(learned)]
    rows += [(None, i, None, d, None, 1.0, None) for i, d in enumerate(wanted)] * 2
    rows += [("r1", 1, "2", "Rye Bread", None, 1.0, None), ("r0", 2, "1", "Oat Milk L", None, 1.0, None),
             ("r0", 3, "99", "Unknown thing", None, 1.0, None), ("r5", 1000, None, "Oat Milk 1 L", None, 1.0, None),
             ("r5", 4, None, None, None, 1.0, None)]
    found = barcodes.fill_missing_barcodes(spark, spark.createDataFrame(rows, ITEMS_SCHEMA), scratch_dir).collect()
    assert len(found) == 2 * len(wanted) + 3
    assert {r.description: r.matched_barcode for r in found if r.barcode is None} == wanted
    assert {r.barcode: r.matched_barcode for r in found if r.barcode} == {"1": "1", "2": "2", "99": None}
    assert spark.read.parquet(f"{scratch_dir}/quality").first() == (1.0, 1.0, 1.0)


def test_held_out_quality(spark, scratch_dir):
    barcodes.fill_missing_barcodes(spark, Tables(spark, tables_dir("sf0.1")).items(), scratch_dir)
    quality = spark.read.parquet(f"{scratch_dir}/quality").first()
    assert quality.right_if_matched >= 0.97
    assert quality.found_if_seen >= 0.99
    assert quality.found_if_misread >= 0.65


def test_no_lines(spark, scratch_dir):
    assert barcodes.fill_missing_barcodes(spark, spark.createDataFrame([], ITEMS_SCHEMA), scratch_dir).count() == 0
