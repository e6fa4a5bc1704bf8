"""Category activity: click, order and payment counts, top categories and their
busiest sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import top_n_per_group

KINDS = ("click", "order", "pay")


def category_events(actions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per category event an action stands for.

    First match wins: a click of ``click_category_id`` when it is not -1; else one
    order per id of ``order_category_ids``; else one payment per id of
    ``pay_category_ids``. Searches give nothing; a repeated id gives one event each
    time. ``keep`` lists action columns carried along."""
    keep = ["session_id", "action_time"] if keep is None else keep
    click = F.col("click_category_id") != -1
    ids = (
        F.when(click, F.array(F.col("click_category_id")))
        .when(F.col("order_category_ids").isNotNull(), F.col("order_category_ids"))
        .otherwise(F.col("pay_category_ids"))
    )
    kind = (
        F.when(click, F.lit("click"))
        .when(F.col("order_category_ids").isNotNull(), F.lit("order"))
        .when(F.col("pay_category_ids").isNotNull(), F.lit("pay"))
    )
    return actions.select(*keep, F.explode(ids).alias("category_id"), kind.alias("kind"))


def category_counts(actions: DataFrame) -> DataFrame:
    """Click, order and payment counts per category with at least one event; a kind
    without events counts 0. Aggregated partially on each task before the shuffle."""
    events = category_events(actions, keep=[])
    return events.groupBy("category_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in KINDS]
    )


def category_order() -> list:
    """Clicks, orders, payments (all descending), then ``category_id``."""
    return [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    ]


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` categories by clicks, orders, payments (all descending), then
    ``category_id``; ``rank`` is the position. Planned as a take-ordered over the
    per-category counts, which hold one row per category."""
    counts = category_counts(actions)
    top = counts.orderBy(*category_order()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*category_order()))).select(
        "category_id", "click_count", "order_count", "pay_count", "rank"
    )


def category_session_counts(actions: DataFrame) -> DataFrame:
    """Clicks per (category, session); orders and payments do not count."""
    clicks = actions.where(F.col("click_category_id") != -1)
    return (
        clicks.groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def clicks_in_categories(actions: DataFrame, categories: DataFrame) -> DataFrame:
    """Click rows whose category is one of ``categories.category_id``. The category
    list is a top-n result, so it is broadcast."""
    top = F.broadcast(categories.select(F.col("category_id").alias("click_category_id")))
    return actions.join(top, "click_category_id", "left_semi")


def top_sessions_per_category(
    actions: DataFrame,
    categories: DataFrame | None = None,
    n: int = 10,
    n_categories: int = 10,
) -> DataFrame:
    """For each top category, its ``n`` sessions with most clicks, ties by
    ``session_id``; ``rank`` is the position within the category. The category list
    defaults to :func:`top_categories` over the same actions."""
    top = categories if categories is not None else top_categories(actions, n_categories)
    clicks = clicks_in_categories(actions, top)
    counts = category_session_counts(clicks)
    ranked = top_n_per_group(
        counts, ["category_id"], [F.col("click_count").desc(), F.col("session_id").asc()], n
    )
    return ranked.select("category_id", "session_id", "click_count", "rank")
