"""Upload sessions: pauses at the limit, late uploads that join sessions, and restarts."""

import os
import random
from datetime import datetime, timedelta

from tests.util import normalized, rows_of
from tillroll.sources import RECEIPTS_SCHEMA
from tillroll.streaming.sessions import read_upload_sessions, stream_upload_sessions
from tillroll.streaming.sinks import run_until_caught_up

START = datetime(2026, 3, 1, 23, 10)


def land(spark, folder, uploads):
    """Add one file of made-up (minute, user, receipt, total) uploads."""
    rows = [(r, u, *[None] * 6, total, None, START + timedelta(minutes=m), None) for m, u, r, total in uploads]
    spark.createDataFrame(rows, RECEIPTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def sessions_after(spark, folder):
    run_until_caught_up(stream_upload_sessions(
        spark, os.path.join(folder, "landing"), os.path.join(folder, "out"), os.path.join(folder, "ck"),
        max_files_per_trigger=1))
    return normalized(rows_of(read_upload_sessions(spark, os.path.join(folder, "out"))))


def plain_sessions(uploads):
    found = []
    for m, user, receipt, total in sorted(uploads, key=lambda u: (u[1] or "", u[0])):
        if user is None:
            continue
        if not found or found[-1][0][1] != user or m - found[-1][-1][0] > 30:
            found.append([])
        found[-1].append((m, user, receipt, total))
    return normalized([
        (run[0][1], START + timedelta(minutes=run[0][0]), START + timedelta(minutes=run[-1][0]), len(run),
         len({r for _, _, r, _ in run}), float(sum(t for *_, t in run if t is not None))
         if any(t is not None for *_, t in run) else None) for run in found])


def test_a_late_upload_joins_two_sessions_after_a_restart(spark, scratch_dir):
    from decimal import Decimal
    first = [(0, "a", "r1", Decimal("1.50")), (30, "a", "r1", Decimal("1.50")), (61, "a", "r2", None), (5, None, "r9", None)]
    land(spark, f"{scratch_dir}/landing", first)
    found = sessions_after(spark, scratch_dir)
    assert found == plain_sessions(first) and len(found) == 2
    late = [(45, "a", "r3", None), (91, "a", "r1", Decimal("2.00"))]
    land(spark, f"{scratch_dir}/landing", late)
    found = sessions_after(spark, scratch_dir)
    assert found == plain_sessions(first + late) and len(found) == 1


def test_any_batches_give_the_same_sessions(spark, scratch_dir):
    draw = random.Random(1)
    uploads = [(draw.randrange(3000), draw.choice("abcd"), f"r{draw.randrange(60)}", None) for _ in range(300)]
    for part in range(4):  # in no order of time
        land(spark, f"{scratch_dir}/landing", uploads[part::4])
    assert sessions_after(spark, scratch_dir) == plain_sessions(uploads)
