"""Batch queries over a folder of the shop's tables (``<name>.parquet`` each).

Each function reads what it needs from ``data_dir`` and returns a lazy DataFrame; the
actions are bound to their schema on read, so filters and column pruning still reach
the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas, sources
from shoplens.functions.ids import split_ids as split_id_list
from shoplens.operators import actions as act
from shoplens.operators import categories, pageflow, regional
from shoplens.operators.pageflow import DEFAULT_FLOW
from shoplens.session import new_run_folder
from shoplens.sinks import jdbc, warehouse


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_actions(spark, sources.table_path(data_dir, "user_visit_action"))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_users(spark, sources.table_path(data_dir, "user_info"))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_products(spark, sources.table_path(data_dir, "product_info"))


def _cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_cities(spark, sources.table_path(data_dir, "city_info"))


def write_quarantine(rejects: DataFrame, quarantine: str, run_id: str | None = None) -> str:
    """Append rejected rows to a quarantine table, as partition ``run=<run_id>``;
    earlier runs' rows stay. Returns the run id."""
    run_id = run_id or uuid.uuid4().hex
    rejects.withColumn("run", F.lit(run_id)).write.mode("append").partitionBy("run").parquet(quarantine)
    return run_id


def checked_actions(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The typed action log, after rows whose date or time does not parse were appended to
    ``quarantine`` (by default a new folder below the job-state root). The check reads only the
    two columns it needs; whole rows are read only if some fail it."""
    raw = sources.read_raw_actions(spark, sources.table_path(data_dir, "user_visit_action"))
    rejects = sources.action_rejects(raw)
    none = rejects.select("date", "action_time").isEmpty()
    write_quarantine(rejects.limit(0) if none else rejects, quarantine or new_run_folder(spark, "action-rejects"))
    return sources.type_actions(raw)


def read_actions(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The action log with typed dates, times and id lists. Rows whose date or time does not
    parse are appended to ``quarantine``, or a new folder below the job-state root."""
    return checked_actions(spark, data_dir, quarantine)


def action_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rows of a raw action delivery whose date or time does not parse, as stored in the
    quarantine table (without ``quarantine``, a new one below the job-state root)."""
    raw = sources.read_raw_actions(spark, sources.table_path(data_dir, "action_delivery"))
    quarantine = quarantine or new_run_folder(spark, "action-rejects")
    run_id = write_quarantine(sources.action_rejects(raw), quarantine)
    return spark.read.schema(raw.schema).parquet(f"{quarantine}/run={run_id}")


def daily_page_conversion(spark: SparkSession, data_dir: str, flow=DEFAULT_FLOW) -> DataFrame:
    """Per logged day and flow step, transitions divided by actions on its first page."""
    return pageflow.daily_conversion_rates(_actions(spark, data_dir), flow)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user account."""
    return _users(spark, data_dir)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue."""
    return _products(spark, data_dir)


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities and their sales areas."""
    return _cities(spark, data_dir)


def split_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored id-list text of orders and payments with its parsed ids."""
    raw = sources.read_raw_actions(spark, sources.table_path(data_dir, "user_visit_action"))
    texts = raw.select(F.explode(F.array(*schemas.ID_LIST_COLUMNS)).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    ids = texts.withColumn("ids", split_id_list("raw"))
    return ids.select("raw", "ids", F.size("ids").alias("n_ids"))


def filter_actions(spark: SparkSession, data_dir: str, **conditions) -> DataFrame:
    """Actions of known users meeting the inclusive conditions ``start_date``, ``end_date``,
    ``start_age`` and ``end_age``, with age. A condition left out, null or empty is no bound."""
    path = sources.table_path(data_dir, "user_visit_action")
    logged = sources.read_actions(spark, path, conditions.get("start_date"), conditions.get("end_date"))
    return act.filter_actions(logged, _users(spark, data_dir), **conditions)


def join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions with their user's age, profession and gender; unknown users drop out."""
    joined = act.join_users(_actions(spark, data_dir), _users(spark, data_dir))
    return joined.select(
        "date", "user_id", "session_id", "page_id", "action_time", "click_category_id",
        "click_product_id", "city_id", "age", "professional", "gender",
    )


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action expanded into its click, order or payment category events."""
    return categories.category_events(_actions(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click, order and payment counts per category over all actions."""
    return categories.category_counts(_actions(spark, data_dir))


def category_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per category and session over all actions."""
    return categories.category_session_counts(_actions(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n categories with most clicks, then orders, then payments."""
    return categories.top_categories(_actions(spark, data_dir), n)


def top_sessions_per_category(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n busiest sessions of each of the ten top categories, over all actions."""
    return categories.top_sessions_per_category(_actions(spark, data_dir), n=n)


def clicks_in_categories(spark: SparkSession, data_dir: str, **conditions) -> DataFrame:
    """Qualifying clicks that fall in the ten top categories of the qualifying actions."""
    qualifying = filter_actions(spark, data_dir, **conditions)
    top = categories.top_categories(qualifying, 10)
    kept = categories.clicks_in_categories(qualifying, top)
    return kept.select("session_id", "user_id", "action_time", "click_category_id")


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action paired with the next action of its session."""
    return pageflow.page_transitions(_actions(spark, data_dir))


def filter_flow(spark: SparkSession, data_dir: str, flow=DEFAULT_FLOW) -> DataFrame:
    """Page transitions that are adjacent steps of the target flow."""
    return pageflow.filter_flow(pageflow.page_transitions(_actions(spark, data_dir)), flow)


def page_visit_counts(spark: SparkSession, data_dir: str, flow=DEFAULT_FLOW) -> DataFrame:
    """Actions on each flow page but the last."""
    return pageflow.page_visit_counts(_actions(spark, data_dir), flow)


def page_transition_counts(spark: SparkSession, data_dir: str, flow=DEFAULT_FLOW) -> DataFrame:
    """Occurrences of each flow step as consecutive actions of a session."""
    return pageflow.page_transition_counts(_actions(spark, data_dir), flow)


def page_conversion_rates(spark: SparkSession, data_dir: str, flow=DEFAULT_FLOW) -> DataFrame:
    """Per flow step, transitions divided by actions on its first page."""
    return pageflow.page_conversion_rates(_actions(spark, data_dir), flow)


def product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions that clicked a product."""
    rows = act.product_clicks(_actions(spark, data_dir))
    return rows.select("date", "user_id", "session_id", "page_id", "action_time", "click_category_id",
                       "click_product_id", "city_id")


def enrich_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product clicks with city, area and product name."""
    return regional.enrich_clicks(_actions(spark, data_dir), _cities(spark, data_dir), _products(spark, data_dir))


def area_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product clicks per area and product id (unknown products included)."""
    clicks = regional.clicks_with_area(_actions(spark, data_dir), _cities(spark, data_dir))
    return regional.area_product_counts(clicks, "click_product_id", "product_id")


def attach_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area product click counts with names; unknown products drop out."""
    return regional.attach_product_names(area_product_counts(spark, data_dir), _products(spark, data_dir))


def area_product_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product clicks per area and product name, namesakes merged."""
    return regional.area_product_name_counts(_actions(spark, data_dir), _cities(spark, data_dir),
                                             _products(spark, data_dir))


def area_product_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product clicks per area, product name and city."""
    return regional.named_city_counts(_actions(spark, data_dir), _cities(spark, data_dir), _products(spark, data_dir))


def city_share(spark: SparkSession, data_dir: str, other_label: str = regional.OTHER_LABEL) -> DataFrame:
    """Per area and product, the label of the two leading cities' shares and the rest."""
    clicks = regional.clicks_with_area(_actions(spark, data_dir), _cities(spark, data_dir))
    labels = regional.city_share(clicks, ["area", "click_product_id"], other_label=other_label)
    return labels.select("area", F.col("click_product_id").alias("product_id"), "city_click_ratio")


def city_share_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's share of its area's product clicks."""
    return regional.city_share_percent(regional.clicks_with_area(_actions(spark, data_dir), _cities(spark, data_dir)))


def area_top_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each area's top products by id, ties kept, with the city share label."""
    return regional.area_top_products(_actions(spark, data_dir), _cities(spark, data_dir),
                                      _products(spark, data_dir), n)


def area_top_products_by_name(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each area's n most-clicked product names."""
    return regional.area_top_products_by_name(_actions(spark, data_dir), _cities(spark, data_dir),
                                              _products(spark, data_dir), n)


def attach_top_city(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each area's top product names with the city that clicked each most."""
    return regional.area_top_product_names_with_city(_actions(spark, data_dir), _cities(spark, data_dir),
                                                     _products(spark, data_dir), n)


def save_table(spark: SparkSession, data_dir: str, name: str = "typed_user_visit_action",
               path: str | None = None) -> DataFrame:
    """Write the typed action log as table ``name`` (dropping any earlier one) and read
    it back. Without ``path`` the table is placed in a new folder below the job-state
    root, so no earlier session's files are in the way."""
    location = path or f"{new_run_folder(spark, 'warehouse')}/{name}"
    warehouse.save_table(read_actions(spark, data_dir), name, location)
    return spark.table(name)


# Column DDL for relational tables: long texts and non-ASCII letters must round-trip.
AREA_COUNT_INFO_COLUMNS = (
    "task_id VARCHAR(64), area VARCHAR(1024), product_name VARCHAR(8192), city_click_ratio VARCHAR(8192)"
)
CATEGORY_TOP10_COLUMNS = "task_id VARCHAR(64)"
CATEGORY_SESSION_TOP10_COLUMNS = "task_id VARCHAR(64), session_id VARCHAR(1024)"
JUMP_PAGE_RATIO_COLUMNS = "task_id VARCHAR(64), page_jump VARCHAR(64)"


def append_jdbc(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "area_count_info",
                task_id: str | None = None) -> DataFrame:
    """Append one run of the area top-product job to relational table ``table`` and
    read the table back. Without ``url`` an in-memory database private to this
    process is used, which is only meant for trying the job out."""
    from shoplens.plans import jobs

    if url is None:
        url = f"jdbc:derby:memory:shoplens_{uuid.uuid4().hex};create=true"
    rows = jobs.area_product_top_three_job(spark, data_dir, task_id=task_id)
    jdbc.append_jdbc(rows, url, table, column_types=AREA_COUNT_INFO_COLUMNS)
    back = jdbc.read_jdbc(spark, url, table)
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c)
                         for c in rows.columns])
