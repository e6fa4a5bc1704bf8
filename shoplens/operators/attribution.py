"""Orders credited to the ads that their users clicked before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ad_attribution(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Per clicked ad, its clicks and their users, and the orders credited to it and their buyers.

    An order is credited to the last ad that its user clicked at or before it; of clicks at the
    same time, the lowest ad id counts. User 0 is not logged in, so its orders are credited to none.

    Clicks and orders of a user are sorted together, hour by hour, so that a busy user's are spread
    over many tasks. What is left of each hour, one row per ad, then takes the ad that the hours
    before it ended with."""
    no_ad = F.lit(None).cast("string")
    clicked = clicks.groupBy("user_id", F.col("ts").alias("at"), "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    ordered = (
        actions.where(F.col("order_product_ids").isNotNull() & (F.col("user_id") != 0))
        .groupBy(F.col("user_id").cast("string").alias("user_id"), F.col("action_time").alias("at"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    none = F.lit(0).cast("long")
    events = clicked.withColumn("orders", none).unionByName(ordered.withColumns({"ad_id": no_ad, "clicks": none}))

    hour = F.call_function("div", F.unix_seconds("at"), F.lit(3600))
    # At one time, clicks come first, and the lowest ad id last among them.
    in_hour = Window.partitionBy("user_id", "hour").orderBy("at", F.col("ad_id").desc_nulls_last())
    followed = events.withColumn("hour", hour).select(
        "user_id", "hour", "at", "clicks", "orders",
        F.last("ad_id", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)).alias("ad_id"),
    )
    hours = followed.groupBy("user_id", "hour", "ad_id").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("orders").alias("orders"),
        F.max(F.when(F.col("clicks") > 0, F.col("at"))).alias("last_click"),
    )
    # Orders before an hour's first click have no ad yet and no last click, so they sort first.
    by_hour = Window.partitionBy("user_id").orderBy("hour", F.col("last_click").asc_nulls_first(), F.col("ad_id").desc())
    credited = hours.withColumn("ad_id", F.last("ad_id", ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, 0)))
    users = credited.where(F.col("ad_id").isNotNull()).groupBy("ad_id", "user_id").agg(F.sum("clicks").alias("clicks"), F.sum("orders").alias("orders"))
    return users.groupBy("ad_id").agg(
        F.sum("clicks").alias("click_count"),
        F.count(F.lit(1)).alias("user_count"),
        F.sum("orders").alias("order_count"),
        F.count_if(F.col("orders") > 0).alias("buyer_count"),
    )
