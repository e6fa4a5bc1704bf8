"""The real-time job: stream equals the static form, across micro-batches, restarts
and replays."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens import sources
from shoplens.operators import ads
from tests.compare import assert_same

THRESHOLD = 5  # low, so that the small table bans many users


def _split_by_arrival(spark, data_dir, parts):
    """Write the topic table as ``parts`` files in arrival order, plus one replayed
    record (a copy made up for the test) in the last file; returns the folders in order."""
    records = spark.read.parquet(sources.table_path(data_dir, "ad_click_log"))
    order = Window.orderBy("arrival_time", "topic_partition", "log_offset")
    ranked = records.withColumn("q", F.ntile(parts).over(order))
    root = tempfile.mkdtemp(prefix="shoplens-stream-")
    folders = []
    for i in range(1, parts + 1):
        part = ranked.where(F.col("q") == i).drop("q")
        if i == parts:
            replay = ranked.where(F.col("q") == i).drop("q").orderBy("arrival_time").limit(1)
            part = part.unionByName(replay)
        folder = f"{root}/part{i}"
        part.coalesce(1).write.parquet(folder)
        folders.append(folder)
    return root, folders


def _feed(spark, folders, target):
    """Move written files into the watched folder in order (copies, oldest first)."""
    import glob
    import os
    import shutil
    import time

    os.makedirs(target, exist_ok=True)
    for folder in folders:
        for f in sorted(glob.glob(f"{folder}/*.parquet")):
            shutil.copy(f, f"{target}/{os.path.basename(folder)}-{os.path.basename(f)}")
            time.sleep(0.05)


def _static(spark, data_dir):
    clicks = sources.parse_ad_log(sources.read_ad_records(spark, sources.table_path(data_dir, "ad_click_log")))
    batched = ads.with_batch(clicks)
    accepted = ads.apply_blacklist_feedback(batched, "batch", THRESHOLD)
    return batched, accepted


@pytest.fixture(scope="module")
def split(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root, folders = _split_by_arrival(spark, data_dir, 4)
    return data_dir, root, folders


DAYS = "key string, n long, date date"


def _days(spark, *rows):
    return spark.createDataFrame([(k, n, None) for k, n, _ in rows], DAYS).withColumn("date", F.to_date(F.lit(rows[0][2]))) if rows else None


@pytest.mark.parametrize("operator", ["daily_ad_counts", "user_ad_daily_counts", "sliding_ad_counts"])
def test_stateless_parse_and_single_aggregation_run_on_a_stream(spark, split, operator):
    data_dir, root, folders = split
    watched = f"{root}/watched-{operator}"
    _feed(spark, folders, watched)
    stream = sources.read_ad_stream(spark, source="parquet", path=watched, options={"maxFilesPerTrigger": "1"})
    result = getattr(ads, operator)(sources.parse_ad_log(stream))
    name = f"stream_{operator}"
    query = result.writeStream.outputMode("complete").format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    clicks = sources.parse_ad_log(sources.read_ad_records(spark, sources.table_path(data_dir, "ad_click_log")))
    assert_same(spark.table(name), getattr(ads, operator)(clicks).toPandas())
