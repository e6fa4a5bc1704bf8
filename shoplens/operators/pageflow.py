"""Page flow: consecutive page pairs within sessions and step conversion rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def flow_pairs(flow=DEFAULT_FLOW) -> list[tuple[int, int]]:
    """The flow's adjacent pairs; 1,2,3 gives (1, 2) and (2, 3)."""
    pages = [int(p) for p in flow]
    return sorted({(a, b) for a, b in zip(pages, pages[1:])})


def is_flow_step(flow=DEFAULT_FLOW) -> Column:
    """True for transitions whose (from_page, to_page) is an adjacent pair of
    ``flow``. The pairs are literals, so the test runs inside generated code with no
    join; the list is as long as the flow."""
    steps = [F.struct(F.lit(a).cast("bigint").alias("from_page"), F.lit(b).cast("bigint").alias("to_page"))
             for a, b in flow_pairs(flow)]
    if not steps:
        return F.lit(False)
    return F.struct("from_page", "to_page").isin(*steps)


def next_pages(actions: DataFrame, bucket_seconds: int = 3600, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every action with the next action of its session, ordered by ``action_time`` then
    ``page_id``; ``to_page`` and ``to_time`` are null for a session's last one. All
    action kinds pair, and pairs cross midnight. Columns named in ``carry`` are kept from
    the first action, and order actions that tie otherwise.

    A session is cut into time buckets of ``bucket_seconds`` so that no single task
    has to hold a whole session: actions pair within their (session, bucket), and
    then only the first and last action of every bucket are ordered per session, so
    each bucket's last action meets the first action of the next non-empty bucket.
    Even a session holding a large share of all actions is spread over many tasks.
    Both steps use the same columns of the same shuffle, so Spark reads the log once."""
    bucket = F.floor(F.unix_seconds("action_time") / F.lit(bucket_seconds)).cast("long")
    rows = actions.select(F.col("session_id").alias("session"), "page_id", "action_time", bucket.alias("bucket"), *carry)
    inner = Window.partitionBy("session", "bucket").orderBy("action_time", "page_id", *carry)
    paired = rows.select(
        "session", "page_id", "action_time", *carry,
        F.lead("page_id").over(inner).alias("to_page"),
        F.lead("action_time").over(inner).alias("to_time"),
        F.lag("action_time").over(inner).isNull().alias("first"),
    )
    columns = [F.col("session").alias("session_id"), F.col("page_id").alias("from_page"), "to_page", F.col("action_time").alias("from_time"), "to_time", *carry]
    within = paired.where(F.col("to_time").isNotNull()).select(*columns)
    # Among equal times a bucket's first action sorts before its last one.
    outer = Window.partitionBy("session").orderBy("action_time", "page_id", *carry, F.col("first").desc())
    edges = paired.withColumn("last", F.col("to_time").isNull()).where("first or last")
    stitched = edges.withColumns({"to_page": F.lead("page_id").over(outer), "to_time": F.lead("action_time").over(outer)})
    return within.unionByName(stitched.where("last").select(*columns))


def page_transitions(actions: DataFrame, bucket_seconds: int = 3600, carry: tuple[str, ...] = ()) -> DataFrame:
    """The pairs of consecutive actions among :func:`next_pages`."""
    return next_pages(actions, bucket_seconds, carry).where(F.col("to_time").isNotNull())


def filter_flow(transitions: DataFrame, flow=DEFAULT_FLOW) -> DataFrame:
    """Transitions that are adjacent steps of ``flow``."""
    return transitions.where(is_flow_step(flow))


def page_visit_counts(actions: DataFrame, flow=DEFAULT_FLOW) -> DataFrame:
    """Actions of any kind on each flow page except the last one."""
    pages = sorted({int(p) for p in list(flow)[:-1]})
    return (
        actions.where(F.col("page_id").isin(pages))
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )


def page_transition_counts(actions: DataFrame, flow=DEFAULT_FLOW) -> DataFrame:
    """How often each flow step occurs as consecutive actions of a session."""
    kept = filter_flow(page_transitions(actions), flow)
    return kept.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transition_count"))


def _conversion_rates(actions: DataFrame, flow, keys: list[str]) -> DataFrame:
    """Transitions and visits from one pass: an action is a visit of its page, and also a
    transition if another action follows."""
    steps = next_pages(actions, carry=tuple(keys))
    counts = steps.groupBy(*keys, "from_page", "to_page").agg(F.count(F.lit(1)).alias("transition_count"))
    visits = F.sum("transition_count").over(Window.partitionBy(*keys, "from_page")).cast("long")
    found = counts.withColumn("visit_count", visits).where(is_flow_step(flow))
    ratio = (F.col("transition_count") / F.col("visit_count")).alias("ratio")
    return found.select(*keys, "from_page", "to_page", "transition_count", "visit_count", ratio)


def page_conversion_rates(actions: DataFrame, flow=DEFAULT_FLOW) -> DataFrame:
    """Per flow step seen at least once: transitions divided by all actions on the
    step's first page, unrounded. Steps are independent, not a cumulative funnel."""
    return _conversion_rates(actions, flow, [])


def daily_conversion_rates(actions: DataFrame, flow=DEFAULT_FLOW) -> DataFrame:
    """As :func:`page_conversion_rates`, for each logged day: a transition belongs to the
    ``date`` of its first action. Steps not taken on a day give no row."""
    return _conversion_rates(actions, flow, ["date"])
