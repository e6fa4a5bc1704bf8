"""Hand-sized cases for ad-click parsing, trends, top ads and bans."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import ads
from shoplens.sources import parse_ad_log, reject_ad_records
from tests.rows import epoch_ms, record, records_df, utc


def test_parse_rejects_short_and_non_numeric_lines(spark):
    t = utc(2026, 10, 26, 1, 0, 0)
    # Made-up records for the test, most of them deliberately malformed.
    recs = records_df(spark, [
        record(0, "1 a b u", t),
        record(1, "x a b u 1", t),
        record(2, "1 a b u 1 extra", t),
        record(3, "", t),
        record(4, " 1 a b u 1", t),
        record(5, " 1 a b u 1", t),
        record(6, "99999999999999999999 a b u 1", t),
        record(7, "5 a  u 1", t),
    ])
    parsed = {r.log_offset: r for r in parse_ad_log(recs).collect()}
    assert sorted(parsed) == [2, 7]
    assert (parsed[2].area, parsed[2].city, parsed[2].user_id, parsed[2].ad_id) == ("a", "b", "u", "1")
    assert parsed[7].city == ""
    rejects = sorted(r.log_offset for r in reject_ad_records(recs).collect())
    assert rejects == [0, 1, 3, 4, 5, 6]


def test_trend_series_orders_minutes_across_midnight(spark):
    times = [utc(2026, 10, 31, 23, 59, 10), utc(2026, 11, 1, 0, 0, 5), utc(2026, 11, 1, 0, 0, 50)]
    clicks = spark.createDataFrame([("7", t) for t in times], "ad_id string, ts timestamp")
    trend = ads.ad_click_trend(clicks, dt.datetime(2026, 11, 1, 0, 1, tzinfo=dt.timezone.utc), "3 minutes")
    assert [tuple(r) for r in trend.collect()] == [("7", '[{"23:59":1},{"00:00":2}]')]
    default = ads.ad_click_trend(clicks)
    assert default.first().series == '[{"23:59":1},{"00:00":2}]'


def test_sliding_windows_hold_each_minute_three_times(spark):
    clicks = spark.createDataFrame([("1", utc(2026, 10, 26, 10, 5, 30))], "ad_id string, ts timestamp")
    rows = ads.sliding_ad_counts(clicks).orderBy("window_start").collect()
    assert [r.window_start.strftime("%H:%M") for r in rows] == ["10:03", "10:04", "10:05"]
    assert all(r.minute == "10:05" and r.click_count == 1 for r in rows)


def test_every_area_keeps_its_own_top_three(spark):
    rows = [(dt.date(2026, 10, 26), f"area{a}", str(ad), 10 - ad) for a in range(4) for ad in range(4)]
    counts = spark.createDataFrame(rows, "date date, area string, ad_id string, click_count long")
    top = ads.top_ads_per_area(counts)
    assert top.count() == 12
    assert top.select("area").distinct().count() == 4
    json_rows = {r.area: r.top_ads for r in ads.daily_top_ads(counts).collect()}
    assert json_rows["area0"] == '[{"0":10},{"1":9},{"2":8}]'


def ban_case_clicks(spark):
    """Threshold 2: u1 crosses in batch 1 (same day), so its batch-2 click is dropped."""
    day1, day2 = utc(2026, 10, 26, 10, 0, 0), utc(2026, 10, 27, 10, 0, 0)
    rows = []
    for batch, user, ad, n, ts in [
        (0, "u1", "1", 2, day1), (0, "u2", "1", 2, day1),
        (1, "u1", "1", 2, day1), (1, "u2", "2", 1, day1),
        (2, "u1", "2", 1, day2), (2, "u2", "1", 1, day2),
    ]:
        rows += [(batch, user, ad, ts)] * n
    return spark.createDataFrame(rows, "batch long, user_id string, ad_id string, ts timestamp")


def test_ban_takes_effect_after_the_crossing_batch(spark):
    clicks = ban_case_clicks(spark)
    bans = ads.ban_batches(clicks, threshold=2)
    assert [tuple(r) for r in bans.collect()] == [("u1", 1)]
    accepted = ads.apply_blacklist_feedback(clicks, "batch", threshold=2)
    assert accepted.count() == 8
    assert accepted.where((F.col("user_id") == "u1") & (F.col("batch") == 2)).count() == 0


def test_event_day_and_minute_follow_the_zone(spark):
    df = spark.createDataFrame([(utc(2026, 10, 26, 23, 30, 0),)], "ts timestamp")
    utc_row = ads.event_time_labels(df.withColumnRenamed("ts", "ts")).first()
    assert (str(utc_row.event_date), utc_row.event_minute) == ("2026-10-26", "23:30")
    tokyo = ads.event_time_labels(df, "Asia/Tokyo").first()
    assert (str(tokyo.event_date), tokyo.event_minute) == ("2026-10-27", "08:30")


def test_batch_is_the_arrival_slot(spark):
    t = utc(2026, 10, 26, 0, 0, 0)
    df = spark.createDataFrame([(t + dt.timedelta(milliseconds=ms),) for ms in (0, 2999, 3000)], "arrival_time timestamp")
    slots = [r.batch for r in ads.with_batch(df).collect()]
    base = epoch_ms(t) // 3000
    assert slots == [base, base, base + 1]
