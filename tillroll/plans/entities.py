"""Store entity resolution.

Receipts identify a store by whichever of address, number and phone were
printed, so one store can appear under several keys. Identifiers printed
together on one receipt belong to the same store; the connected components
of that "printed together" graph are the store entities. Each entity is
named by its smallest node text (``kind:value``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators import top_rows
from tillroll.session import checkpoint_root
from tillroll.plans.base import DEFAULT_AS_OF, DEFAULT_MONTHS, Tables, in_window, money, with_keys
from tillroll.sources import stored_table

ID_KINDS = (("address", "store_address"), ("number", "store_number"), ("phone", "store_phone"))


def _node(kind: str, column: str) -> Column:
    return F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{kind}:"), F.col(column)))


def store_identifier_graph(receipts: DataFrame) -> DataFrame:
    """Distinct identifier combinations with their row counts (the graph's source)."""
    checkpoint_root(receipts.sparkSession)
    return (receipts.groupBy(*[_node(k, c).alias(k) for k, c in ID_KINDS])
            .agg(F.count(F.lit(1)).alias("receipts"))
            .where(F.col("address").isNotNull() | F.col("number").isNotNull()
                   | F.col("phone").isNotNull())
            .checkpoint())


def store_entities(combos: DataFrame) -> DataFrame:
    """``node`` -> ``entity`` for every identifier node."""
    kinds = [k for k, _ in ID_KINDS]
    edges = None
    for i, a in enumerate(kinds):
        for b in kinds[i + 1:]:
            e = (combos.where(F.col(a).isNotNull() & F.col(b).isNotNull())
                 .select(F.col(a).alias("src"), F.col(b).alias("dst")))
            edges = e if edges is None else edges.unionByName(e)
    nodes = None
    for k in kinds:
        n = combos.where(F.col(k).isNotNull()).select(F.col(k).alias("node"))
        nodes = n if nodes is None else nodes.unionByName(n)
    labels = connected_components(edges, nodes)
    return labels.select("node", F.col("component").alias("entity"))


def store_entity_resolution(receipts: DataFrame) -> DataFrame:
    """One row per identifier node: kind, value, entity and receipts carrying it."""
    combos = store_identifier_graph(receipts)
    per_node = None
    for k, _ in ID_KINDS:
        n = combos.where(F.col(k).isNotNull()).select(F.lit(k).alias("kind"),
                                                      F.col(k).alias("node"), "receipts")
        per_node = n if per_node is None else per_node.unionByName(n)
    counts = per_node.groupBy("kind", "node").agg(F.sum("receipts").cast("long").alias("receipts"))
    out = counts.join(store_entities(combos), "node")
    return out.select("kind", F.expr("substring(node, length(kind) + 2)").alias("value"),
                      "entity", "receipts")


def store_daily_totals_resolved(receipts: DataFrame, as_of: str | None = DEFAULT_AS_OF,
                                num_months: int = DEFAULT_MONTHS, k: int = 10) -> DataFrame:
    """Daily spend of the ``k`` largest store entities over the window."""
    entities = store_entities(store_identifier_graph(receipts))
    first_node = F.coalesce(*[_node(kind, c) for kind, c in ID_KINDS])
    rows = (with_keys(receipts)
            .where(first_node.isNotNull() & in_window(as_of, num_months))
            .select(first_node.alias("node"), "receipt_total", "purchase_time")
            .join(entities, "node"))
    totals = rows.groupBy("entity").agg(money("receipt_total").alias("total"))
    best = top_rows(totals, [F.col("total").desc_nulls_last(), F.col("entity").asc()], k)
    return (rows.join(F.broadcast(best.select("entity")), "entity")
            .groupBy("entity", F.to_date("purchase_time").alias("purchase_date"))
            .agg(money("receipt_total").alias("daily_total"), F.count(F.lit(1)).alias("receipts")))


MASTER_FIELDS = ["store_name", "store_address", "store_number", "store_phone", "store_city", "store_state"]


def store_master(receipts: DataFrame) -> DataFrame:
    """One record per real store with its usual name, address, number, phone, city and state.

    Addresses that differ in case or outer spaces are one key, and so are phones that
    differ in punctuation. Keys printed on one receipt belong to one store, and so do
    keys connected through any chain of receipts. ``store`` is the smallest
    of its keys. Equal printings are counted before they meet their store,
    so a store with very many receipts is no burden to a single task.
    """
    checkpoint_root(receipts.sparkSession)
    address = F.lower(F.trim("store_address"))
    phone = F.regexp_replace("store_phone", "[^0-9]", "")
    printed = (receipts.select(F.when(address != "", F.concat(F.lit("address:"), address)).alias("address"),
                               F.when(phone != "", F.concat(F.lit("phone:"), phone)).alias("phone"), *MASTER_FIELDS)
               .where(F.col("address").isNotNull() | F.col("phone").isNotNull())
               .groupBy("address", "phone", *MASTER_FIELDS).agg(F.count(F.lit(1)).alias("rows")).checkpoint())
    pairs = printed.select("address", "phone").distinct()
    nodes = pairs.select(F.explode(F.array_compact(F.array("address", "phone"))).alias("node"))
    labels = connected_components(
        pairs.where("address is not null and phone is not null").select(F.col("address").alias("src"), F.col("phone").alias("dst")),
        nodes)
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in MASTER_FIELDS])
    values = (printed.withColumn("node", F.coalesce("address", "phone")).join(labels, "node")
              .select(F.col("component").alias("store"), "rows", F.explode(fields).alias("of")).select("store", "rows", "of.*")
              .groupBy("store", "field", "value").agg(F.sum("rows").alias("rows")))
    best = F.struct((-F.col("rows")).alias("rows"), "value")
    usual = [F.min(F.when((F.col("field") == c) & F.col("value").isNotNull(), best)).alias(c) for c in MASTER_FIELDS]
    keys = labels.groupBy(F.col("component").alias("store")).agg(F.count(F.lit(1)).alias("keys"))
    counted = F.sum(F.when(F.col("field") == MASTER_FIELDS[0], F.col("rows"))).alias("receipts")
    return (values.groupBy("store").agg(*usual, counted).join(keys, "store")
            .select("store", *[F.col(f"{c}.value").alias(c) for c in MASTER_FIELDS], "receipts", "keys"))


def store_master_job(spark, tables_dir: str) -> DataFrame:
    """The store master table, as written."""
    return stored_table(store_master(Tables(spark, tables_dir).receipts()), "store-master")


def store_entity_resolution_job(spark, tables_dir: str) -> DataFrame:
    """Identifier nodes with their store entity."""
    return store_entity_resolution(Tables(spark, tables_dir).receipts())


def store_daily_totals_resolved_job(spark, tables_dir: str) -> DataFrame:
    """Daily spend of the ten largest store entities."""
    return store_daily_totals_resolved(Tables(spark, tables_dir).receipts())
