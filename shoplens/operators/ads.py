"""Ad clicks: daily totals, top ads, sliding per-minute counts, trends and bans.

These are the static forms of the real-time job's outputs; the real-time job in
``shoplens.streaming`` reuses them on each micro-batch. Aggregations on raw clicks
run partially on every task first, so a hot user or ad costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.labels import compose_key, pairs_to_json
from shoplens.functions.times import event_day, event_minute, minute_start
from shoplens.operators.ranking import top_n_per_group
from shoplens.sources.ad_log import POSITION, ad_batch

BAN_THRESHOLD = 60  # clicks on one ad in one day above which a user is banned
CLICK_COLUMNS = ["topic_partition", "log_offset", "arrival_time", "ts", "area", "city", "user_id", "ad_id"]


def _duration_seconds(d: str | dt.timedelta | int) -> int:
    if isinstance(d, dt.timedelta):
        return int(d.total_seconds())
    if isinstance(d, int):
        return d
    amount, unit = str(d).split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale


def event_time_labels(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Day and minute labels of each distinct click time in ``tz``."""
    ts = clicks.select("ts").distinct()
    return ts.select(
        "ts",
        event_day("ts", tz).alias("event_date"),
        event_minute("ts", tz).alias("event_minute"),
        minute_start("ts").alias("minute_start"),
    )


def with_day(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Clicks with ``date``, the day of their event time in ``tz``."""
    return clicks.withColumn("date", event_day("ts", tz))


def daily_ad_counts(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Clicks per (date, area, city, ad_id), date the day of the event time."""
    return (
        with_day(clicks, tz)
        .groupBy("date", "area", "city", "ad_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def daily_ad_count_labels(city_counts: DataFrame) -> DataFrame:
    """Daily totals keyed by one ``date:area:city:ad`` label, as a key-value store
    holds them; the separate key columns stay alongside."""
    label = compose_key([F.date_format("date", "yyyy-MM-dd"), "area", "city", "ad_id"], ":")
    return city_counts.select(label.alias("label"), "date", "area", "city", "ad_id", "click_count")


def area_ad_counts(city_counts: DataFrame) -> DataFrame:
    """Sum the city out of the daily totals: clicks per (date, area, ad_id)."""
    return city_counts.groupBy("date", "area", "ad_id").agg(F.sum("click_count").cast("long").alias("click_count"))


def top_ads_per_area(area_counts: DataFrame, n: int = 3) -> DataFrame:
    """For every (date, area), its ``n`` ads with most clicks, ties by ``ad_id``."""
    ranked = top_n_per_group(
        area_counts, ["date", "area"], [F.col("click_count").desc(), F.col("ad_id").asc()], n
    )
    return ranked.select("date", "area", "ad_id", "click_count", "rank")


def daily_top_ads(area_counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` ads per (date, area) as one compact JSON list, count descending:
    ``[{"4":9},{"1":7}]``."""
    top = top_ads_per_area(area_counts, n)
    grouped = top.groupBy("date", "area").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("ad_id").alias("k"), F.col("click_count").alias("n"))))
        .alias("ads")
    )
    return grouped.select("date", "area", pairs_to_json("ads").alias("top_ads"))


def minute_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per ad and event minute."""
    return clicks.groupBy("ad_id", minute_start("ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("click_count")
    )


def sliding_ad_counts(clicks: DataFrame, length: str = "3 minutes", slide: str = "1 minute") -> DataFrame:
    """Clicks per (window, ad, minute) for windows ``[s, s + length)`` starting on
    every multiple of ``slide``; each minute appears in ``length / slide`` windows.

    Minutes are counted first and only the per-minute counts are copied into their
    windows, instead of copying every click."""
    return sliding_windows(minute_counts(clicks), length, slide)


def sliding_windows(per_minute: DataFrame, length: str = "3 minutes", slide: str = "1 minute") -> DataFrame:
    """Counts per ad and minute, copied into every window that holds the minute."""
    length_s, slide_s = _duration_seconds(length), _duration_seconds(slide)
    m = F.unix_seconds("minute_start")
    last_start = m - F.pmod(m, F.lit(slide_s))
    first_start = last_start - F.lit(((length_s - 1) // slide_s) * slide_s)
    starts = F.sequence(first_start, last_start, F.lit(slide_s))
    windows = per_minute.select("*", F.explode(starts).alias("s")).where(F.col("s") + length_s > m)
    return windows.select(
        F.timestamp_seconds("s").alias("window_start"),
        F.timestamp_seconds(F.col("s") + length_s).alias("window_end"),
        "ad_id",
        "minute_start",
        event_minute("minute_start").alias("minute"),
        "click_count",
    )


def latest_minute_end(clicks: DataFrame):
    """End of the UTC minute holding the latest click time, as a scalar subquery."""
    return clicks.agg(
        F.timestamp_seconds(F.unix_seconds(F.date_trunc("minute", F.max("ts"))) + 60)
    ).scalar()


def ad_click_trend(clicks: DataFrame, as_of=None, length: str = "3 minutes") -> DataFrame:
    """Per ad, the click count of each minute in ``[as_of - length, as_of)`` as a
    JSON series ordered by time, ``[{"23:59":1},{"00:00":2}]``; minutes without
    clicks are absent. ``as_of`` defaults to the end of the latest click's minute."""
    end: Column = F.lit(as_of) if as_of is not None else latest_minute_end(clicks)
    start = F.timestamp_seconds(F.unix_seconds(end) - _duration_seconds(length))
    recent = clicks.where((F.col("ts") >= start) & (F.col("ts") < end))
    per_minute = minute_counts(recent).select(
        "ad_id",
        F.struct(
            F.col("minute_start").alias("t"),
            event_minute("minute_start").alias("k"),
            F.col("click_count").alias("n"),
        ).alias("m"),
    )
    series = per_minute.groupBy("ad_id").agg(F.sort_array(F.collect_list("m")).alias("series"))
    return series.select("ad_id", pairs_to_json("series").alias("series"))


def user_ad_daily_counts(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Clicks per (date, user_id, ad_id)."""
    return (
        with_day(clicks, tz)
        .groupBy("date", "user_id", "ad_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def detect_blacklist(counts: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Users with some (date, ad) count strictly above ``threshold``, once each, with
    their largest count."""
    over = counts.where(F.col("click_count") > threshold)
    return over.groupBy("user_id").agg(F.max("click_count").alias("max_count"))


def exclude_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks whose ``user_id`` is not on the ban list (exact text). Spark broadcasts
    the list when its measured size allows and shuffles both sides otherwise."""
    return clicks.join(blacklist.select("user_id").distinct(), "user_id", "left_anti").select(*clicks.columns)


def ban_batches(clicks: DataFrame, threshold: int = BAN_THRESHOLD, tz: str = "UTC",
                prior_counts: DataFrame | None = None) -> DataFrame:
    """First batch after which each user has some (date, ad) count above ``threshold``.

    ``clicks`` carries a ``batch`` column. Clicks are first counted per (user, date,
    ad, batch), so a hot user or ad adds at most one row per batch; a running sum over
    batches then finds the crossing. ``prior_counts`` (date, user_id, ad_id,
    click_count) seeds the sums with counts of earlier batches."""
    per_batch = (
        with_day(clicks, tz)
        .groupBy("user_id", "date", "ad_id", "batch")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if prior_counts is not None:
        base = prior_counts.select("user_id", "date", "ad_id", F.col("click_count").alias("base"))
        per_batch = per_batch.join(base, ["user_id", "date", "ad_id"], "left")
    else:
        per_batch = per_batch.withColumn("base", F.lit(0).cast("long"))
    running = F.sum("n").over(
        Window.partitionBy("user_id", "date", "ad_id").orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    crossed = per_batch.withColumn("total", F.coalesce("base", F.lit(0)) + running).where(
        F.col("total") > threshold
    )
    return crossed.groupBy("user_id").agg(F.min("batch").alias("ban_batch"))


def apply_blacklist_feedback(clicks: DataFrame, batch_col: str = "batch", threshold: int = BAN_THRESHOLD,
                             tz: str = "UTC") -> DataFrame:
    """Clicks the real-time job accepts when bans take effect from the batch after
    the crossing: a user's clicks count in full up to and including the batch that
    bans them, and none after. Until the first crossing a user's filtered and
    unfiltered counts agree, so the crossing is found on all clicks in one pass."""
    batched = clicks if batch_col == "batch" else clicks.withColumnRenamed(batch_col, "batch")
    bans = ban_batches(batched, threshold, tz)
    joined = batched.join(bans, "user_id", "left")
    kept = joined.where(F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch")))
    return kept.select(*[c for c in batched.columns])


def with_batch(clicks: DataFrame, batch_ms: int = 3000) -> DataFrame:
    """Clicks with ``batch``, their arrival slot of ``batch_ms`` milliseconds."""
    return clicks.withColumn("batch", ad_batch("arrival_time", batch_ms))


__all__ = [
    "BAN_THRESHOLD",
    "CLICK_COLUMNS",
    "POSITION",
    "ad_click_trend",
    "apply_blacklist_feedback",
    "area_ad_counts",
    "ban_batches",
    "daily_ad_count_labels",
    "daily_ad_counts",
    "daily_top_ads",
    "detect_blacklist",
    "event_time_labels",
    "exclude_blacklisted",
    "latest_minute_end",
    "minute_counts",
    "sliding_ad_counts",
    "sliding_windows",
    "top_ads_per_area",
    "user_ad_daily_counts",
    "with_batch",
    "with_day",
]
