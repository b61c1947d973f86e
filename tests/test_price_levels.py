"""Price levels of chains against a plain least-squares solution."""

import numpy as np

from tests.conftest import tables_dir
from tillroll.operators.two_way import group_effects
from tillroll.plans import chains
from tillroll.plans.base import Tables


def plain_levels(prices):
    """Price level by chain from one dense least-squares fit of all given prices."""
    names, barcodes = sorted({p[0] for p in prices}), sorted({p[1] for p in prices})
    design = np.zeros((len(prices), len(names) + len(barcodes)))
    for row, (chain, barcode, _) in enumerate(prices):
        design[row, names.index(chain)] = design[row, len(names) + barcodes.index(barcode)] = 1
    fitted = np.linalg.lstsq(design, np.log([p[2] for p in prices]), rcond=None)[0]
    return dict(zip(names, fitted))


def check(found, prices):
    plain = plain_levels(prices)
    for market in {r.market for r in found}:
        members = [r for r in found if r.market == market]
        assert market == min(r.chain for r in members)
        middle = np.mean([plain[r.chain] for r in members])
        for r in members:
            assert np.isclose(r.price_level, np.exp(plain[r.chain] - middle), rtol=1e-7)


def test_levels_through_other_chains_and_separate_markets(spark):
    # Made-up prices: a-b-c-d form a chain of common products, x-y a market of their own, z sells alone.
    prices = [("a", "1", 2.0), ("b", "1", 3.0), ("b", "2", 5.0), ("c", "2", 4.0), ("c", "3", 1.0), ("d", "3", 1.7),
              ("a", "4", 9.0), ("b", "4", 10.0), ("x", "5", 2.0), ("y", "5", 8.0), ("z", "6", 3.0), ("x", "7", 1.0)]
    found = chains.chain_price_levels(
        spark.createDataFrame(prices, "chain string, barcode string, unit_price double")).collect()
    levels = {r.chain: r for r in found}
    assert {r.chain: r.market for r in found} == dict(zip("abcdxyz", "aaaaxxz"))
    assert levels["x"].products == 2 and np.isclose(levels["x"].price_level, 0.5) and levels["z"].price_level == 1
    check(found, prices)


def test_levels_of_the_stored_receipts(spark):
    for data in ("sf0.001", "odd"):
        t = Tables(spark, tables_dir(data))
        prices = [tuple(r) for r in chains.chain_unit_prices(t.receipts(), t.items()).collect()]
        found = chains.chain_price_levels_job(spark, tables_dir(data)).collect()
        assert {r.chain: r.products for r in found} == {c: sum(p[0] == c for p in prices) for c, _, _ in prices}
        check(found, prices)


def test_no_prices_and_equal_prices(spark):
    schema = "group string, item string, value double"
    assert group_effects(spark.createDataFrame([], schema)).count() == 0
    rows = [(g, i, 1.5) for g in "ab" for i in "12"]
    assert {r.effect for r in group_effects(spark.createDataFrame(rows, schema)).collect()} == {0.0}
