"""Raw deliveries, daily conversion, single conditions and late topic files."""

import datetime as dt
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens import schemas, sources
from shoplens.functions import event_day, event_minute
from shoplens.plans import offline, realtime
from shoplens.sources.ad_log import _unseen


def _is_time(text, pattern, form):
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return False
    try:
        dt.datetime.strptime(text, form)
    except ValueError:
        return False
    return True


def test_rejected_rows_are_those_that_no_calendar_has(spark, data_root):
    rows = pq.read_table(f"{data_root}/sf0.01/action_delivery.parquet").to_pylist()
    day = r"\d{4}-\d\d-\d\d"
    bad = [
        (r["date"], r["action_time"], r["session_id"]) for r in rows
        if not (_is_time(r["date"], day, "%Y-%m-%d") and _is_time(r["action_time"], day + r" \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"))
    ]
    got = [(r.date, r.action_time, r.session_id) for r in offline.action_rejects(spark, f"{data_root}/sf0.01").collect()]
    assert bad and sorted(got, key=repr) == sorted(bad, key=repr)


def test_daily_conversion_adds_up_to_all_transitions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    total = {}
    for r in offline.daily_page_conversion(spark, folder).collect():
        assert 0 < r.ratio <= 1
        total[r.from_page, r.to_page] = total.get((r.from_page, r.to_page), 0) + r.transition_count
    assert total == {(r.from_page, r.to_page): r.transition_count for r in offline.page_transition_counts(spark, folder).collect()}


def test_one_condition_alone_sets_no_other_bound(spark, data_root):
    folder = f"{data_root}/sf0.001"
    wanted = offline.join_users(spark, folder).where("age >= 20").count()
    assert offline.filter_actions(spark, folder, start_age=20).count() == wanted


def test_stream_delivers_records_however_late_their_file_comes(spark, tmp_path):
    # Made-up records: each file is read in a batch of its own, the newest arrivals first.
    noon = dt.datetime(2026, 10, 30, 12)
    for number, hours in enumerate((0, -3, -30)):
        rows = [(0, number * 5 + k, noon + dt.timedelta(hours=hours), "text") for k in range(5)]
        spark.createDataFrame(rows + rows[:1], schemas.AD_RECORDS).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
    stream = sources.read_ad_stream(spark, "parquet", {"maxFilesPerTrigger": "1"}, str(tmp_path / "topic"))
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(tmp_path / "out"))
    query.awaitTermination()
    assert sorted(r.log_offset for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(15))


def test_seen_positions_are_kept_as_ranges():
    # Made-up offsets; the state object stands in for the one that Spark passes.
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, rng, seen = State(), np.random.default_rng(1), set()
    for offsets in np.array_split(np.concatenate([rng.permutation(500), rng.permutation(500)]), 13):
        frame = pd.DataFrame({"log_offset": np.append(offsets, offsets[:3]), "block": 0})
        new = [k for part in _unseen((0, 0), iter([frame[:9], frame[9:]]), state) for k in part["log_offset"]]
        assert sorted(new) == sorted(set(offsets.tolist()) - seen)
        seen |= set(offsets.tolist())
    assert state.get == ([0], [500])


def test_stopped_stream_resumes_from_its_folder(spark, tmp_path):
    # Made-up records; the second file comes while the stream is stopped.
    topic, state = str(tmp_path / "data" / "ad_click_log.parquet"), str(tmp_path / "state")
    for number in range(2):
        rows = [(0, number * 5 + k, dt.datetime(2026, 10, 30, 12), "text") for k in range(5)]
        spark.createDataFrame(rows, schemas.AD_RECORDS).coalesce(1).write.mode("append").parquet(topic)
        delivered = realtime.read_ad_stream(spark, str(tmp_path / "data"), state)
        assert sorted(r.log_offset for r in delivered.collect()) == list(range(number * 5 + 5))


def test_labels_hold_when_the_sessions_clocks_go_back(spark):
    times = spark.range(1).select(F.timestamp_seconds(F.lit(1793514600)).alias("ts"))  # 2026-11-01 06:30 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = times.select(event_day("ts").cast("string"), event_minute("ts"), event_minute("ts", "Asia/Tokyo")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2026-11-01", "06:30", "15:30")
