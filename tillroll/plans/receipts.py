"""Loading, cleaning and validating raw receipt headers.

These jobs turn the raw upload table into typed tables (``load_receipts``,
``clean_receipts``), keep bad rows apart with the reason they failed
(``quarantine_bad_receipts``), report and remove repeated uploads
(``duplicate_receipt_ids``, ``latest_receipts``), summarise upload delays
(``late_upload_summary``) and land uploads in a table partitioned by upload
day (``ingest_receipts_by_scan_day``).
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import has_any, timestamp_literal
from tillroll.operators import pick_per_key
from tillroll.plans.base import Tables, with_keys
from tillroll.session import checkpoint_root, work_dir
from tillroll.sources import fs, stored_table, write_report

LOADED_COLUMNS = ["receipt_id", "user_id", "store_name", "store_address", "store_number",
                  "store_phone", "receipt_total", "purchase_time", "receipt_scanned_at",
                  "consumer_user_agent", "store_id"]

MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_MICROS = 3 * 24 * MICROS_PER_HOUR


def load_receipts(receipts: DataFrame) -> DataFrame:
    """Typed receipts: parsed purchase time and store key, one row per input row."""
    return with_keys(receipts).select(*LOADED_COLUMNS)


def clean_receipts(receipts: DataFrame, keep_number_only: bool = False) -> DataFrame:
    """Receipts the category report reads: those with an address or a phone.

    A receipt identified only by its store number is dropped unless
    ``keep_number_only``. Rows with an unreadable purchase time stay.
    """
    keep = (has_any("store_address", "store_number", "store_phone") if keep_number_only
            else has_any("store_address", "store_phone"))
    return (with_keys(receipts.where(keep))
            .select("receipt_id", "store_id", "store_name", "receipt_total", "purchase_time",
                    "consumer_user_agent"))


def receipt_problems(receipts: DataFrame) -> DataFrame:
    """Receipts with an array ``problems`` naming every failed check (empty when clean)."""
    checks = F.array(
        F.when(F.col("purchase_time").isNull(), F.lit("bad_purchase_time")),
        F.when(~has_any("store_address", "store_number", "store_phone"), F.lit("no_store")),
        F.when(F.col("receipt_total").isNull(), F.lit("no_total")))
    return with_keys(receipts).withColumn("problems", F.filter(checks, lambda x: x.isNotNull()))


def quarantine_bad_receipts(receipts: DataFrame) -> DataFrame:
    """One row per (receipt row, failed check); clean rows give none."""
    checked = receipt_problems(receipts)
    return checked.select("receipt_id", "receipt_scanned_at",
                          F.explode("problems").alias("reason"),
                          F.col("receipt_purchase_date").alias("raw_purchase_date"))


def split_bad_receipts(receipts: DataFrame, quarantine_path: str, clean_path: str,
                       mode: str = "errorifexists") -> tuple[str, str]:
    """Write failing rows with their reasons and passing rows as typed receipts.

    The checks are computed once and persisted in the shared checkpoint
    folder, so the two outputs see the same rows even if the input changes
    between the writes.
    """
    checkpoint_root(receipts.sparkSession)
    checked = receipt_problems(receipts).checkpoint()
    bad = checked.select("receipt_id", "receipt_scanned_at", F.explode("problems").alias("reason"),
                         F.col("receipt_purchase_date").alias("raw_purchase_date"))
    good = checked.where(F.size("problems") == 0).select(*LOADED_COLUMNS)
    write_report(bad, quarantine_path, "parquet", mode)
    write_report(good, clean_path, "parquet", mode)
    return quarantine_path, clean_path


def duplicate_receipt_ids(receipts: DataFrame) -> DataFrame:
    """Receipt ids uploaded more than once, with row and distinct-version counts.

    Identical rows are first counted in one aggregation (NULLs equal), so a
    receipt with very many repeated uploads is combined map-side.
    """
    versions = receipts.groupBy(*receipts.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("receipt_id").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("receipt_scanned_at").alias("first_scanned_at"),
        F.max("receipt_scanned_at").alias("last_scanned_at"))
    return per_id.where(F.col("rows") > 1)


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt id: the latest upload, ties to the greatest whole row."""
    return pick_per_key(receipts, ["receipt_id"], [F.col("receipt_scanned_at")])


def late_upload_summary(receipts: DataFrame) -> DataFrame:
    """Per upload day: uploads, unreadable, late (over 3 days) and early rows, longest delay."""
    rows = with_keys(receipts).select(
        F.to_date("receipt_scanned_at").alias("scan_day"),
        (F.unix_micros("receipt_scanned_at") - F.unix_micros("purchase_time")).alias("_delay"))
    return rows.groupBy("scan_day").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count(F.when(F.col("_delay").isNull(), 1)).alias("unreadable"),
        F.count(F.when(F.col("_delay") > LATE_AFTER_MICROS, 1)).alias("late"),
        F.count(F.when(F.col("_delay") < 0, 1)).alias("early"),
        (F.max("_delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"))


def approx_distinct_receipts_by_day(receipts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Uploads and approximate distinct receipt ids per purchase day, all time.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) are merged
    map-side, so the per-day cost stays bounded however many uploads a day has.
    """
    rows = with_keys(receipts).where(F.col("purchase_time").isNotNull())
    return rows.groupBy(F.to_date("purchase_time").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.approx_count_distinct("receipt_id", rsd).alias("receipts_approx"))


INGESTED_COLUMNS = ["scan_day", "receipt_id", "store_id", "store_name", "receipt_total",
                    "purchase_time", "receipt_scanned_at", "consumer_user_agent", "user_id"]


def scan_day_rows(receipts: DataFrame) -> DataFrame:
    """Typed receipts with their UTC upload day, in the ingested table's layout."""
    return with_keys(receipts).select(F.to_date("receipt_scanned_at").alias("scan_day"),
                                      *INGESTED_COLUMNS[1:])


def _day_chunks(days, chunk_days):
    """Consecutive runs of at most ``chunk_days`` days from a sorted day list."""
    chunk = []
    for d in days:
        if chunk and ((d - chunk[0]).days >= chunk_days):
            yield chunk
            chunk = []
        chunk.append(d)
    if chunk:
        yield chunk


def _loaded_days(spark, table_path: str) -> dict[datetime.date, tuple[int, int]]:
    """Row count and content digest of each day as it was last loaded."""
    if not fs.exists(spark, f"{table_path}/_loaded"):
        return {}
    last = (spark.read.parquet(f"{table_path}/_loaded").groupBy("scan_day")
            .agg(F.max(F.struct("load", "rows", "digest")).alias("last")))
    return {r.scan_day: (r.last.rows, r.last.digest) for r in last.collect()}


def ingest_receipts_by_scan_day(spark, receipts: DataFrame, table_path: str, days=None,
                                chunk_days: int = 92, rows_per_file: int = 2_000_000) -> str:
    """Load uploads into a Parquet table partitioned by ``scan_day``.

    Days are loaded oldest first in chunks spanning up to ``chunk_days``
    days; each chunk is one Spark job that overwrites only its own day
    partitions (dynamic partition overwrite), after which the row count and
    a content digest of its days are added to ``<table>/_loaded``. A later
    load skips days that are unchanged since and loads all others, so it
    resumes at the first day not fully written and picks up uploads that
    arrived for days loaded before. Passing ``days`` reloads exactly those
    days, replacing their rows and nothing else; readers pass over a day
    whose last load found no rows.

    Rows are shuffled by (day, bucket) before writing, with one bucket per
    ``rows_per_file`` rows of the day, so every day is written as a few
    files of bounded size however the input files are laid out.

    Only one small row per upload day is read back to the driver.
    """
    rows = scan_day_rows(receipts)
    part_of_hash = F.pmod(F.xxhash64(*INGESTED_COLUMNS), F.lit(1 << 31))
    per_day = {r.scan_day: (r.rows, r.digest) for r in rows.groupBy("scan_day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(part_of_hash).alias("digest")).collect()}
    if days is None:
        done = _loaded_days(spark, table_path)
        todo = [d for d in sorted(per_day) if done.get(d) != per_day[d]]
    else:
        todo = sorted(days)
    for chunk in _day_chunks(todo, chunk_days):
        start, end = chunk[0], chunk[-1] + datetime.timedelta(days=1)
        # One row per day of the chunk: at most chunk_days rows.
        loading = spark.createDataFrame([(d, *per_day.get(d, (0, 0))) for d in chunk],
                                        "scan_day date, rows long, digest long")
        files = loading.select("scan_day", F.greatest(F.lit(1), F.ceil(F.col("rows") / rows_per_file))
                               .alias("_files"))
        part = (rows.where((F.col("receipt_scanned_at") >= timestamp_literal(start.isoformat()))
                           & (F.col("receipt_scanned_at") < timestamp_literal(end.isoformat()))
                           & F.col("scan_day").isin(*chunk))
                .join(F.broadcast(files), "scan_day")
                .withColumn("_bucket", F.pmod(F.xxhash64("receipt_id", "receipt_scanned_at"),
                                              F.col("_files")))
                .repartition("scan_day", "_bucket")
                .drop("_bucket", "_files"))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("scan_day").parquet(table_path))
        (loading.withColumn("load", F.unix_micros(F.current_timestamp())).coalesce(1)
         .write.mode("append").parquet(f"{table_path}/_loaded"))
    return table_path


def read_ingested(spark, table_path: str) -> DataFrame:
    """The ingested table with ``scan_day`` as its first column."""
    emptied = [day for day, (rows, _) in _loaded_days(spark, table_path).items() if rows == 0]
    rows = spark.read.parquet(table_path).select(*INGESTED_COLUMNS)
    return rows.where(~F.col("scan_day").isin(*emptied)) if emptied else rows


def receipt_total_reconciliation(receipts: DataFrame, items: DataFrame,
                                 tolerance: str = "0.15") -> DataFrame:
    """Compare each receipt's printed total with the sum of its line prices.

    The header is the latest upload of the receipt; lines are its distinct
    line rows (exact repeats once). ``status`` is ``no_lines``, ``no_total``,
    ``no_prices``, ``match`` (difference at most ``tolerance`` of the line
    total plus one cent, compared in exact decimal arithmetic) or
    ``mismatch``. Line sums are computed per
    receipt id before the join, so a receipt with very many lines reaches
    the join as one row.
    """
    heads = latest_receipts(receipts).select("receipt_id",
                                             F.col("receipt_total").alias("header_total"))
    lines = (items.where(F.col("rewards_receipt_id").isNotNull()).distinct()
             .groupBy(F.col("rewards_receipt_id").alias("receipt_id"))
             .agg(F.count(F.lit(1)).alias("line_count"), F.sum("final_price").alias("line_total")))
    joined = heads.join(lines, "receipt_id", "left").select(
        "receipt_id", "header_total", F.coalesce("line_count", F.lit(0)).alias("line_count"),
        "line_total")
    diff = F.col("header_total") - F.col("line_total")
    status = (F.when(F.col("line_count") == 0, "no_lines")
              .when(F.col("header_total").isNull(), "no_total")
              .when(F.col("line_total").isNull(), "no_prices")
              .when(F.abs(diff) <= F.lit(Decimal(tolerance)) * F.abs(F.col("line_total"))
                    + F.lit(Decimal("0.01")), "match")
              .otherwise("mismatch"))
    return joined.select("receipt_id", "header_total", "line_count", "line_total",
                         diff.alias("diff"), status.alias("status"))


# Jobs over a folder of raw tables ------------------------------------------------

def load_receipts_job(spark, tables_dir: str) -> DataFrame:
    """Typed receipts table, as written."""
    return stored_table(load_receipts(Tables(spark, tables_dir).receipts()), "receipts")


def clean_receipts_job(spark, tables_dir: str) -> DataFrame:
    """Receipts with an address or phone, typed."""
    return clean_receipts(Tables(spark, tables_dir).receipts())


def quarantine_bad_receipts_job(spark, tables_dir: str) -> DataFrame:
    """Failed checks per receipt row, written apart from the clean receipts."""
    folder = work_dir(spark, "checked-receipts")
    bad, _ = split_bad_receipts(Tables(spark, tables_dir).receipts(), f"{folder}/quarantine", f"{folder}/clean")
    return spark.read.parquet(bad)


def duplicate_receipt_ids_job(spark, tables_dir: str) -> DataFrame:
    """Receipt ids uploaded more than once."""
    return duplicate_receipt_ids(Tables(spark, tables_dir).receipts())


def approx_distinct_receipts_by_day_job(spark, tables_dir: str) -> DataFrame:
    """Uploads and approximate distinct receipts per purchase day."""
    return approx_distinct_receipts_by_day(Tables(spark, tables_dir).receipts())


def ingest_receipts_by_scan_day_job(spark, tables_dir: str) -> DataFrame:
    """Land all uploads in a table partitioned by upload day and read it back."""
    path = ingest_receipts_by_scan_day(spark, Tables(spark, tables_dir).receipts(),
                                       work_dir(spark, "receipts_by_scan_day"))
    return read_ingested(spark, path)


def receipt_total_reconciliation_job(spark, tables_dir: str) -> DataFrame:
    """Printed totals against line sums per receipt."""
    t = Tables(spark, tables_dir)
    return receipt_total_reconciliation(t.receipts(), t.items())


def latest_receipts_job(spark, tables_dir: str) -> DataFrame:
    """The latest upload of every receipt id, as written."""
    return stored_table(latest_receipts(Tables(spark, tables_dir).receipts()), "latest-receipts")


def late_upload_summary_job(spark, tables_dir: str) -> DataFrame:
    """Upload delays per upload day."""
    return late_upload_summary(Tables(spark, tables_dir).receipts())
