"""Whole sessions: which ones meet conditions, and how far they get along a page flow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.pageflow import DEFAULT_FLOW


def listed(values: str | Sequence | None) -> list[str] | None:
    """The entries of a comma-separated condition, or None where nothing is given."""
    if values is None or values == "":
        return None
    return values.split(",") if isinstance(values, str) else [str(v) for v in values]


def _keyword(text: Column) -> Column:
    return F.lower(F.trim(text))


def session_report(actions: DataFrame, users: DataFrame, cities: DataFrame, professionals=None, gender=None,
                   city=None, keywords=None, category_ids=None) -> DataFrame:
    """Sessions among ``actions`` that meet every given condition, with their first and last
    action time, actions and clicks.

    Profession and gender are the user's and decide which actions count. Of the other lists,
    each must be met by some action of the session, not all by the same one: its city's name,
    its search keyword (case and outer spaces do not matter) or its clicked category. Each list
    is comma-separated text or a sequence; ``None`` or ``""`` is no condition, and nulls are on
    no list. ``users`` has one row per user."""
    professionals, gender, city, keywords, category_ids = map(listed, (professionals, gender, city, keywords, category_ids))
    kept = actions
    if professionals is not None or gender is not None:
        chosen = users
        if professionals is not None:
            chosen = chosen.where(F.col("professional").isin(professionals))
        if gender is not None:
            chosen = chosen.where(F.col("gender").isin(gender))
        kept = kept.join(chosen.select("user_id"), "user_id", "left_semi")
    met = {}
    if city is not None:
        # The city table is fixed in size.
        named = F.broadcast(cities.where(F.col("city_name").isin(city)).select("city_id", F.lit(True).alias("in_city")).distinct())
        kept = kept.join(named, "city_id", "left")
        met["city"] = F.col("in_city")
    if keywords is not None:
        met["keyword"] = _keyword(F.col("search_keyword")).isin([_keyword(F.lit(k)) for k in keywords])
    if category_ids is not None:
        met["category"] = F.col("click_category_id").isin([int(c) for c in category_ids])
    sessions = kept.groupBy("session_id", "user_id").agg(
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("action_count"),
        F.count_if(F.col("click_category_id") != -1).alias("click_count"),
        *(F.coalesce(F.bool_or(condition), F.lit(False)).alias(f"met_{name}") for name, condition in met.items()),
    )
    for name in met:
        anywhere = F.max(f"met_{name}").over(Window.partitionBy("session_id"))
        sessions = sessions.withColumn(f"met_{name}", anywhere)
    for name in met:
        sessions = sessions.where(f"met_{name}")
    return sessions.drop(*(f"met_{name}" for name in met))


def _same_page_ahead(flow: list[int]) -> list[int]:
    """For each flow position, how many positions from there on hold the same page."""
    ahead = [1] * len(flow)
    for i in range(len(flow) - 2, -1, -1):
        ahead[i] += ahead[i + 1] if flow[i] == flow[i + 1] else 0
    return ahead


def session_funnel(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW, bucket_seconds: int = 3600) -> DataFrame:
    """How many sessions get through the first page of ``flow``, its first two pages, and so on.

    A session reaches a step if the flow's pages up to it occur in flow order, each on a later
    action (by time, then page) than the one before; other actions may lie between.

    Sessions are cut into time buckets. Each bucket is reduced to where it leads from every flow
    position, and a session's buckets are then followed in order. Equal actions are counted before
    any list is built, so a bucket's list is no longer than its seconds times the flow's pages,
    however many actions a session has."""
    flow = [int(page) for page in flow]
    if not flow:
        raise ValueError("a flow needs at least one page")
    page_at = F.array(*(F.lit(page).cast("long") for page in flow))
    ahead = F.array(*map(F.lit, _same_page_ahead(flow)))

    def advance(position: Column, seen: Column) -> Column:
        moved = position + F.least(seen["n"], F.get(ahead, position)).cast("int")
        return F.when(F.get(page_at, position) == seen["page_id"], moved).otherwise(position)

    seen = actions.where(F.col("page_id").isin(flow)).groupBy("session_id", "action_time", "page_id").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.floor(F.unix_seconds("action_time") / bucket_seconds).alias("bucket")
    steps = F.sort_array(F.collect_list(F.struct("action_time", "page_id", "n")))
    leads_to = F.transform(F.sequence(F.lit(0), F.lit(len(flow))), lambda start: F.aggregate("steps", start, advance))
    buckets = seen.groupBy("session_id", bucket).agg(steps.alias("steps")).select("session_id", "bucket", leads_to.alias("leads_to"))
    sessions = buckets.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("bucket", "leads_to"))).alias("buckets"))
    reached = sessions.select(F.aggregate("buckets", F.lit(0), lambda position, b: F.get(b["leads_to"], position)).alias("reached"))
    counts = reached.agg(*(F.count_if(F.col("reached") >= k).alias(f"n{k}") for k in range(1, len(flow) + 1)))
    rows = [
        F.struct(
            F.lit(k).alias("step"),
            F.lit(page).cast("long").alias("page_id"),
            F.col(f"n{k}").alias("session_count"),
            (F.lit(None).cast("double") if k == 1 else F.try_divide(F.col(f"n{k}"), F.col(f"n{k - 1}"))).alias("step_ratio"),
            F.try_divide(F.col(f"n{k}"), F.col("n1")).alias("total_ratio"),
        )
        for k, page in enumerate(flow, 1)
    ]
    return counts.select(F.inline(F.array(*rows)))
