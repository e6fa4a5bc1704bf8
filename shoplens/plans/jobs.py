"""The shop's batch jobs. Those that publish to a relational table do so under one run id.

* ``category_top_ten_job`` and ``category_session_top_ten_job``: top categories and
  their busiest sessions among actions meeting date and age conditions.
* ``page_jump_ratio_job``: conversion of each adjacent step of a page flow.
* ``area_product_top_three_job``: each area's top products with a city share label.
* ``area_product_name_top_three_job``: each area's top product names with their top city.
* ``session_report_job``: the sessions that meet conditions on date, user, city, search and category.
* ``session_funnel_job``: how many sessions get how far along a page flow.
* ``bought_together_job``: the products most often ordered together with each product.
* ``traffic_report_job``, ``user_retention_job``, ``search_report_job``: traffic per day and area,
  returning users, and what follows each search keyword.
* ``ad_attribution_job``: orders credited to the ads clicked before them.
* ``recommend_products_job``: products that each user is likely to click next.
* ``load_action_days_job``: load a raw delivery of the action log into the warehouse by day.

Every job that reads the action log appends rows whose date or time does not parse to a quarantine
table: ``quarantine``, or a new folder below the job-state root.

Given a JDBC ``url``, a job appends its rows to its relational table; the returned
DataFrame is always the published rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens import sources
from shoplens.functions.labels import compose_key
from shoplens.operators import actions as act
from shoplens.operators import attribution, categories, orders, pageflow, recommend, regional, sessions, traffic
from shoplens.operators.pageflow import DEFAULT_FLOW
from shoplens.plans import offline, realtime
from shoplens.session import new_run_folder
from shoplens.sinks import jdbc, warehouse


def new_task_id() -> str:
    """A fresh run id."""
    return str(uuid.uuid4())


def _publish(rows: DataFrame, url: str | None, table: str, column_types: str) -> DataFrame:
    if url:
        jdbc.append_jdbc(rows, url, table, column_types=column_types)
    return rows


def category_top_ten_job(spark: SparkSession, data_dir: str, conditions: dict | None = None,
                         task_id: str | None = None, url: str | None = None, quarantine: str | None = None) -> DataFrame:
    """The ten categories with most clicks, then orders, then payments, among
    actions that meet ``conditions``, under one run id; appended to ``category_top10``."""
    offline.checked_actions(spark, data_dir, quarantine)
    qualifying = offline.filter_actions(spark, data_dir, **(conditions or {}))
    rows = act.tag_run(categories.top_categories(qualifying, 10).drop("rank"), task_id or new_task_id())
    return _publish(rows, url, "category_top10", offline.CATEGORY_TOP10_COLUMNS)


def category_session_top_ten_job(spark: SparkSession, data_dir: str, conditions: dict | None = None,
                                 task_id: str | None = None, url: str | None = None, quarantine: str | None = None) -> DataFrame:
    """For each top category, its ten sessions with most clicks among the same
    actions; appended to ``category_session_top10``. Pass the ``task_id`` of the
    matching :func:`category_top_ten_job` run to share its run id."""
    offline.checked_actions(spark, data_dir, quarantine)
    qualifying = offline.filter_actions(spark, data_dir, **(conditions or {}))
    top = categories.top_categories(qualifying, 10)
    busiest = categories.top_sessions_per_category(qualifying, top, n=10)
    rows = act.tag_run(busiest.select("category_id", "session_id", "click_count"), task_id or new_task_id())
    return _publish(rows, url, "category_session_top10", offline.CATEGORY_SESSION_TOP10_COLUMNS)


def run_category_jobs(spark: SparkSession, data_dir: str, conditions: dict | None = None,
                      url: str | None = None, quarantine: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Both category jobs under one shared run id."""
    task_id = new_task_id()
    return (
        category_top_ten_job(spark, data_dir, conditions, task_id, url, quarantine),
        category_session_top_ten_job(spark, data_dir, conditions, task_id, url, quarantine),
    )


def page_jump_ratio_job(spark: SparkSession, data_dir: str, flow=DEFAULT_FLOW, task_id: str | None = None,
                        url: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Conversion ratio of each adjacent flow step, labelled ``a-b``; appended to
    ``jump_page_ratio``. No date or age condition applies."""
    rates = pageflow.page_conversion_rates(offline.checked_actions(spark, data_dir, quarantine), flow)
    labelled = rates.select(compose_key(["from_page", "to_page"], "-").alias("page_jump"), "ratio")
    return _publish(act.tag_run(labelled, task_id or new_task_id()), url, "jump_page_ratio", offline.JUMP_PAGE_RATIO_COLUMNS)


def area_product_top_three_job(spark: SparkSession, data_dir: str, n: int = 3, task_id: str | None = None,
                               url: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Each area's top products by clicks (ties kept) with the city share label;
    appended to ``area_count_info``."""
    actions = offline.checked_actions(spark, data_dir, quarantine)
    top = regional.area_top_products(actions, offline.read_cities(spark, data_dir), offline.read_products(spark, data_dir), n)
    return _publish(act.tag_run(top.drop("rank"), task_id or new_task_id()), url, "area_count_info", offline.AREA_COUNT_INFO_COLUMNS)


def area_product_name_top_three_job(spark: SparkSession, data_dir: str, n: int = 3, quarantine: str | None = None) -> DataFrame:
    """Each area's three most-clicked product names with the city clicking each most."""
    actions = offline.checked_actions(spark, data_dir, quarantine)
    return regional.area_top_product_names_with_city(actions, offline.read_cities(spark, data_dir), offline.read_products(spark, data_dir), n)


def session_report_job(spark: SparkSession, data_dir: str, conditions: dict | None = None, quarantine: str | None = None) -> DataFrame:
    """Every session that meets ``conditions``: the bounds of ``offline.filter_actions`` and the
    lists of ``operators.sessions.session_report``, each optional."""
    conditions = dict(conditions or {})
    bounds = {name: conditions.pop(name, None) for name in ("start_date", "end_date", "start_age", "end_age")}
    offline.checked_actions(spark, data_dir, quarantine)
    kept = offline.filter_actions(spark, data_dir, **bounds)
    return sessions.session_report(kept, offline.read_users(spark, data_dir), offline.read_cities(spark, data_dir), **conditions)


def session_funnel_job(spark: SparkSession, data_dir: str, flow=DEFAULT_FLOW, quarantine: str | None = None) -> DataFrame:
    """How many sessions get through the flow's first page, its first two pages, and so on."""
    return sessions.session_funnel(offline.checked_actions(spark, data_dir, quarantine), flow)


def bought_together_job(spark: SparkSession, data_dir: str, n: int = 3, quarantine: str | None = None) -> DataFrame:
    """For each product, the ``n`` others most often ordered together with it."""
    return orders.bought_together(offline.checked_actions(spark, data_dir, quarantine), offline.read_products(spark, data_dir), n)


def traffic_report_job(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Actions, sessions and users per day and sales area, with totals."""
    return traffic.traffic_report(offline.checked_actions(spark, data_dir, quarantine), offline.read_cities(spark, data_dir))


def user_retention_job(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """How many of the users first seen on each day return on every later day."""
    return traffic.user_retention(offline.checked_actions(spark, data_dir, quarantine))


def search_report_job(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Searches per keyword, and the clicks, orders and payments that follow them."""
    return traffic.search_report(offline.checked_actions(spark, data_dir, quarantine))


def ad_attribution_job(spark: SparkSession, data_dir: str, quarantine: str | None = None, ad_quarantine: str | None = None) -> DataFrame:
    """Per ad, its clicks and the orders of users who clicked it last. Ad-click records that do not
    parse are appended to ``ad_quarantine``, or a new folder below the job-state root."""
    realtime.ad_log_rejects(spark, data_dir, ad_quarantine)
    return attribution.ad_attribution(realtime.clicks(spark, data_dir), offline.checked_actions(spark, data_dir, quarantine))


def recommend_products_job(spark: SparkSession, data_dir: str, until: str | None = None, n: int = 10, quarantine: str | None = None) -> DataFrame:
    """The ``n`` products that each user is most likely to click next, learned from all users'
    clicks logged up to and including ``until``."""
    actions = offline.checked_actions(spark, data_dir, quarantine)
    return recommend.recommend_products(actions, offline.read_products(spark, data_dir), until, n)


def load_action_days_job(spark: SparkSession, data_dir: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Load the raw delivery ``action_delivery`` into warehouse table ``table``: days with accepted
    rows are replaced whole, other days stay, and unreadable rows go to the quarantine. Loading a
    delivery again changes nothing. Returns the whole table.

    A table that does not exist yet first gets the action log; without ``table``, that is a new
    one below the job-state root."""
    name = table or f"action_days_{uuid.uuid4().hex[:12]}"
    if not spark.catalog.tableExists(name):
        location = None if table else f"{new_run_folder(spark, 'warehouse')}/{name}"
        warehouse.replace_days(offline.checked_actions(spark, data_dir, quarantine), name, location)
    delivery = sources.read_raw_actions(spark, sources.table_path(data_dir, "action_delivery"))
    offline.write_quarantine(sources.action_rejects(delivery), quarantine or new_run_folder(spark, "action-rejects"))
    warehouse.replace_days(sources.type_actions(delivery), name)
    return spark.table(name).select(*act.ACTION_COLUMNS)
