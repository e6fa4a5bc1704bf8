"""Traffic and user behaviour over time: visits per day and area, returning users, and what
follows a search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def traffic_report(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Actions, sessions and distinct users per logged day and sales area, with totals where
    ``area``, ``date`` or both are null.

    Actions of null or unknown cities belong to no area but count in the totals over areas; user 0
    is not logged in and counts as no user. A session's actions are counted before the totals are
    made, so each total deals with sessions, not actions."""
    areas = F.broadcast(cities.select("city_id", "area"))  # fixed in size
    visits = actions.join(areas, "city_id", "left").groupBy("date", "area", "session_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    totals = visits.cube("date", "area").agg(
        F.sum("n").alias("action_count"),
        F.count_distinct("session_id").alias("session_count"),
        F.count_distinct(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("user_count"),
        F.grouping("area").alias("over_areas"),
    )
    return totals.where(F.col("area").isNotNull() | (F.col("over_areas") == 1)).drop("over_areas")


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on each logged day, how many are active on that and each later
    day. User 0 is not logged in and left out; days without a returning user give no row."""
    active = actions.where(F.col("user_id") != 0).select("user_id", "date").distinct()
    cohorts = active.withColumn("cohort_date", F.min("date").over(Window.partitionBy("user_id")))
    days = cohorts.groupBy("cohort_date", "date").agg(F.count(F.lit(1)).alias("user_count"))
    first_day = F.when(F.col("date") == F.col("cohort_date"), F.col("user_count"))
    sized = days.withColumn("cohort_size", F.max(first_day).over(Window.partitionBy("cohort_date")))
    return sized.select(
        "cohort_date", "date", F.date_diff("date", "cohort_date").alias("day_number"), "user_count", "cohort_size",
        (F.col("user_count") / F.col("cohort_size")).alias("retention"),
    )


def search_report(actions: DataFrame) -> DataFrame:
    """Per search keyword, its searches and sessions, and the clicks, orders and payments that
    follow it.

    An action follows the latest search of its session at or before its own time; of searches in
    the same second, that for the first keyword in code-point order. Keywords are compared without
    outer spaces and in lower case. An action that also searches counts both ways.

    Equal entries of a session are counted first, so a session holds few rows per second."""
    kind = (
        F.when(F.col("click_category_id") != -1, "click")
        .when(F.col("order_category_ids").isNotNull(), "order")
        .when(F.col("pay_category_ids").isNotNull(), "pay")
    )
    keyword = F.lower(F.trim("search_keyword"))
    entries = F.array(
        F.when(keyword.isNotNull(), F.struct(F.lit("a search").alias("kind"), keyword.alias("keyword"))),
        F.when(kind.isNotNull(), F.struct(kind.alias("kind"), F.lit(None).cast("string").alias("keyword"))),
    )
    rows = actions.select("session_id", "action_time", F.inline(F.array_compact(entries)))
    counted = rows.groupBy("session_id", "action_time", "kind", "keyword").agg(F.count(F.lit(1)).alias("n"))
    # Within a second searches come first, the one that is followed last among them.
    order = Window.partitionBy("session_id").orderBy("action_time", (F.col("kind") != "a search"), F.col("keyword").desc())
    followed = counted.withColumn("keyword", F.coalesce("keyword", F.last("keyword", ignorenulls=True).over(order)))
    number = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0).cast("long"))
    return followed.where(F.col("keyword").isNotNull()).groupBy("keyword").agg(
        number("a search").alias("search_count"),
        F.count_distinct(F.when(F.col("kind") == "a search", F.col("session_id"))).alias("session_count"),
        *(number(kind).alias(f"{kind}_count") for kind in ("click", "order", "pay")),
    )
