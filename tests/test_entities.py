"""Store entity resolution against a plain union-find over the same rows."""

import random

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.util import normalized, rows_of
from tillroll.operators.components import connected_components
from tillroll.plans import entities
from tillroll.plans.base import Tables

KINDS = (("address", "store_address"), ("number", "store_number"), ("phone", "store_phone"))


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    counts = {}
    for row in rows:
        nodes = [f"{k}:{row[c]}" for k, c in KINDS if row[c] is not None]
        for n in nodes:
            parent.setdefault(n, n)
            counts[n] = counts.get(n, 0) + 1
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    entity = {n: min(members) for members in comp.values() for n in members}
    return [(n.split(":", 1)[0], n.split(":", 1)[1], entity[n], counts[n]) for n in parent]


def test_entity_resolution_matches_union_find(spark):
    r = Tables(spark, tables_dir("odd")).receipts()
    rows = r.select("store_address", "store_number", "store_phone").collect()
    got = rows_of(entities.store_entity_resolution(r))
    assert normalized(got) == normalized(_brute_force([row.asDict() for row in rows]))


def test_connected_components_long_shuffled_chain_and_hub(spark):
    names = [f"n{i:04d}" for i in range(4000)]
    random.Random(1).shuffle(names)
    hub = [("hub", f"spoke{i}") for i in range(500)]
    edges = spark.createDataFrame([*zip(names[1:], names[:-1]), *hub], "src string, dst string")
    extra = spark.createDataFrame([("lonely",)], "node string")
    labels = dict(rows_of(connected_components(edges, extra)))
    assert labels.pop("lonely") == "lonely"
    assert {labels.pop(n) for n in names} == {"n0000"}
    assert len(labels) == 501 and set(labels.values()) == {"hub"}


def test_resolved_daily_totals_cover_ten_entities(spark):
    root = tables_dir("sf0.01")
    out = entities.store_daily_totals_resolved_job(spark, root)
    assert out.select("entity").distinct().count() == 10
    assert out.where(F.col("receipts") <= 0).count() == 0
