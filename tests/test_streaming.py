"""Streaming quality counts: several micro-batches, restart with more files, exactly-once totals."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from restock.operators import quality
from restock.sources.tables import read_table
from restock.streaming.quality_stream import run_quality_stream


def _totals(df):
    return {(r["column"], r["rule"]): r["violations"] for r in df.collect()}


def test_counts_across_batches_and_restart(spark, odd_dir):
    feed = read_table(spark, odd_dir, "scoring_batch")
    ranked = feed.withColumn("_part", F.ntile(4).over(Window.orderBy("ReceivedAt", "ID")))
    folder = tempfile.mkdtemp(prefix="feed-")
    state = tempfile.mkdtemp(prefix="state-")
    for part in (1, 2, 3):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"p{part}"))
    src = os.path.join(folder, "p*")
    first = _totals(run_quality_stream(spark, src, state))
    expected3 = _totals(quality.quality_counts(ranked.where(F.col("_part") <= 3).drop("_part"), "test",
                                               dt.date(2025, 6, 30)))
    assert first == expected3
    # A late file arrives; the restarted stream counts only the new rows.
    ranked.where(F.col("_part") == 4).drop("_part").coalesce(1).write.parquet(os.path.join(folder, "p4"))
    second = _totals(run_quality_stream(spark, src, state))
    expected_all = _totals(quality.quality_counts(feed, "test", dt.date(2025, 6, 30)))
    assert second == expected_all
    assert second[("ID", "duplicate")] > 0


def test_counts_after_each_small_batch_and_a_replay(spark, odd_dir):
    feed = read_table(spark, odd_dir, "scoring_batch")
    folder, state = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="state-")
    # The same rows arrive twice, so every id of the second file has been seen before.
    for part in (1, 2):
        feed.coalesce(1).write.parquet(os.path.join(folder, f"p{part}"))
    src = os.path.join(folder, "p*")
    final = _totals(run_quality_stream(spark, src, state, files_per_trigger=1))
    assert final == _totals(quality.quality_counts(feed.unionAll(feed), "test", dt.date(2025, 6, 30)))
    after_first = spark.read.parquet(f"{state}/counts/batch=0")
    assert _totals(after_first) == _totals(quality.quality_counts(feed, "test", dt.date(2025, 6, 30)))
    # Without its commit mark the last batch counts as unfinished and is run again.
    commits = os.path.join(state, "checkpoint", "commits")
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(commits, name))
    assert _totals(run_quality_stream(spark, src, state, files_per_trigger=1)) == final
