"""Filters and joins over the action log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTION_COLUMNS = [
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
]


def _given(bound) -> bool:
    return bound is not None and bound != ""


def _as_date(bound) -> dt.date:
    return bound if isinstance(bound, dt.date) else dt.date.fromisoformat(str(bound))


def join_users(actions: DataFrame, users: DataFrame, user_columns: list[str] | None = None) -> DataFrame:
    """Inner join of actions to their users on ``user_id``; actions of unknown users
    drop out. ``users`` must hold one row per user (see ``read_users``), so an action
    gives at most one row. Spark picks a broadcast or sort-merge join from sizes, and
    adaptive execution splits the partitions of hot users."""
    cols = user_columns if user_columns is not None else ["age", "professional", "gender"]
    return actions.join(users.select("user_id", *cols), "user_id", "inner")


def filter_actions(
    actions: DataFrame,
    users: DataFrame,
    start_date=None,
    end_date=None,
    start_age=None,
    end_age=None,
) -> DataFrame:
    """Actions of known users meeting every given inclusive bound, with the user's age.

    Dates bound the logged ``date`` column, ages ``users.age``. ``None`` or ``""`` means
    no bound. A null age fails any age bound. The age bounds are applied to the user
    side before the join, and the date bounds reach the Parquet scan."""
    kept = actions
    if _given(start_date):
        kept = kept.where(F.col("date") >= F.lit(_as_date(start_date)))
    if _given(end_date):
        kept = kept.where(F.col("date") <= F.lit(_as_date(end_date)))
    ages = users.select("user_id", "age")
    if _given(start_age):
        ages = ages.where(F.col("age") >= F.lit(int(start_age)))
    if _given(end_age):
        ages = ages.where(F.col("age") <= F.lit(int(end_age)))
    joined = kept.join(ages, "user_id", "inner")
    return joined.select(*[c for c in ACTION_COLUMNS if c in kept.columns], "age")


def product_clicks(actions: DataFrame) -> DataFrame:
    """Actions that clicked a product (``click_product_id > 0``)."""
    return actions.where(F.col("click_product_id") > 0)


def tag_run(df: DataFrame, task_id: str) -> DataFrame:
    """Prefix every row with the run's id, one value for the whole run."""
    return df.select(F.lit(task_id).alias("task_id"), *df.columns)
