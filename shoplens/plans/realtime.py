"""Ad-click queries over a folder holding the ``ad_click_log`` table.

The static queries read the table whole. The state queries run the real-time job
itself over the table as a file stream (processing what is there, then stopping)
and read its durable tables back, so they exercise the same code a live job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import sources
from shoplens.operators import ads
from shoplens.plans.offline import write_quarantine
from shoplens.session import new_run_folder
from shoplens.streaming import realtime as rt


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad-click topic as a table, one row per record position."""
    return sources.read_ad_records(spark, sources.table_path(data_dir, "ad_click_log"))


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that parses, as a typed click."""
    return sources.parse_ad_log(records(spark, data_dir))


def read_ad_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the topic table to a Parquet sink (every record once) and read it back. A later
    run with the same ``state_dir`` resumes where the last one stopped."""
    root = state_dir.rstrip("/") if state_dir else new_run_folder(spark, "ad-stream")
    stream = sources.read_ad_stream(spark, source="parquet", path=sources.table_path(data_dir, "ad_click_log"))
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/records")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{root}/records")


def parse_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks: event time, area, city, user and ad of every record that parses."""
    return clicks(spark, data_dir)


def ad_log_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Records that do not parse, as appended to ``quarantine`` (one ``run=`` partition per
    run; by default a new folder below the job-state root)."""
    rejects = sources.reject_ad_records(records(spark, data_dir))
    quarantine = quarantine or new_run_folder(spark, "ad-rejects")
    run_id = write_quarantine(rejects, quarantine)
    schema = T.StructType(rejects.schema.fields + [T.StructField("run", T.StringType())])
    return spark.read.schema(schema).parquet(quarantine).where(F.col("run") == run_id).drop("run")


def event_time_labels(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Day and minute labels of every distinct click time."""
    return ads.event_time_labels(clicks(spark, data_dir), tz)


def daily_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, area, city and ad."""
    return ads.daily_ad_counts(clicks(spark, data_dir))


def daily_ad_count_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals keyed by a ``date:area:city:ad`` label."""
    return ads.daily_ad_count_labels(daily_ad_counts(spark, data_dir))


def area_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clicks per area and ad."""
    return ads.area_ad_counts(daily_ad_counts(spark, data_dir))


def top_ads_per_area(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top n ads per day and area."""
    return ads.top_ads_per_area(area_ad_counts(spark, data_dir), n)


def daily_top_ads(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top n ads per day and area as one JSON list."""
    return ads.daily_top_ads(area_ad_counts(spark, data_dir), n)


def sliding_ad_counts(spark: SparkSession, data_dir: str, length: str = "3 minutes",
                      slide: str = "1 minute") -> DataFrame:
    """Clicks per ad and minute within sliding windows on event time."""
    return ads.sliding_ad_counts(clicks(spark, data_dir), length, slide)


def ad_click_trend(spark: SparkSession, data_dir: str, length: str = "3 minutes", as_of=None) -> DataFrame:
    """Per ad, the recent minutes' click counts as a JSON series."""
    return ads.ad_click_trend(clicks(spark, data_dir), as_of, length)


def last_hour_ad_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad, the last hour's per-minute click counts as a JSON series."""
    return ads.ad_click_trend(clicks(spark, data_dir), None, "60 minutes")


def user_ad_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, user and ad."""
    return ads.user_ad_daily_counts(clicks(spark, data_dir))


def detect_blacklist(spark: SparkSession, data_dir: str, threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad in one day."""
    return ads.detect_blacklist(user_ad_daily_counts(spark, data_dir), threshold)


def exclude_blacklisted(spark: SparkSession, data_dir: str, threshold: int = ads.BAN_THRESHOLD) -> DataFrame:
    """Clicks of users not on the ban list found over all clicks."""
    all_clicks = clicks(spark, data_dir)
    banned = ads.detect_blacklist(ads.user_ad_daily_counts(all_clicks), threshold)
    return ads.exclude_blacklisted(all_clicks, banned)


def apply_blacklist_feedback(spark: SparkSession, data_dir: str, threshold: int = ads.BAN_THRESHOLD,
                             batch_ms: int = 3000) -> DataFrame:
    """Clicks accepted when each ban takes effect from the slot after its crossing."""
    batched = ads.with_batch(clicks(spark, data_dir), batch_ms)
    return ads.apply_blacklist_feedback(batched, "batch", threshold)


# The real-time job, run over the table.

def run_job_over_table(spark: SparkSession, data_dir: str, config: rt.AdJobConfig = rt.AdJobConfig(),
                       state_dir: str | None = None) -> str:
    """Run the real-time job over the stored topic until it is consumed; returns the
    folder holding its tables."""
    root = new_run_folder(spark, "ad-job", state_dir)
    stream = sources.read_ad_stream(spark, source="parquet", path=sources.table_path(data_dir, "ad_click_log"))
    query = rt.run_ad_pipeline(stream, root, trigger=None, config=config)
    query.awaitTermination()
    return root


_NO_BANS = rt.AdJobConfig(apply_bans=False)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily area-city-ad serving table after every batch upserted its keys."""
    return rt.read_serving(spark, run_job_over_table(spark, data_dir, _NO_BANS))


def increment_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day user-ad counters after every batch added its counts once."""
    return rt.read_user_ad_counters(spark, run_job_over_table(spark, data_dir, _NO_BANS))


def add_to_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The durable ban set, with the slot after which each user joined it."""
    bans = rt.read_blacklist(spark, run_job_over_table(spark, data_dir, _NO_BANS))
    return bans.select("user_id", F.col("ban_batch").alias("first_batch"))


def replace_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent-trend snapshot published after the last batch."""
    return rt.read_trend(spark, run_job_over_table(spark, data_dir, _NO_BANS))


def realtime_ad_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real-time job's daily area-city-ad serving table over accepted clicks."""
    return rt.read_serving(spark, run_job_over_table(spark, data_dir))


def realtime_top_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real-time job's top three ads per day and area."""
    return rt.read_top_ads(spark, run_job_over_table(spark, data_dir))


def realtime_ad_trend(spark: SparkSession, data_dir: str, length: str = "3 minutes") -> DataFrame:
    """The real-time job's recent-trend snapshot after its last batch."""
    config = rt.AdJobConfig(trend_length=length)
    return rt.read_trend(spark, run_job_over_table(spark, data_dir, config))


def realtime_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users the real-time job banned, with the slot that banned each."""
    return rt.read_blacklist(spark, run_job_over_table(spark, data_dir))


def realtime_ad_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real-time job's quarantine of records that do not parse."""
    return rt.read_rejects(spark, run_job_over_table(spark, data_dir))


def realtime_user_ad_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real-time job's per-day user-ad counters over accepted clicks."""
    return rt.read_user_ad_counters(spark, run_job_over_table(spark, data_dir))
