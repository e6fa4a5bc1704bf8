"""Warehouse and relational sinks."""

import uuid

import pytest

from shoplens.plans import jobs, offline


def test_save_table_twice_leaves_one_copy(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = offline.save_table(spark, data_dir, name="typed_actions_twice")
    n = first.count()
    again = offline.save_table(spark, data_dir, name="typed_actions_twice")
    assert again.count() == n
    assert dict(again.dtypes)["order_category_ids"] == "array<bigint>"
    assert dict(again.dtypes)["action_time"] == "timestamp"


def test_category_jobs_share_one_run_id(spark, data_root):
    top, sessions = jobs.run_category_jobs(spark, f"{data_root}/sf0.001")
    ids = {r.task_id for r in top.collect()} | {r.task_id for r in sessions.collect()}
    assert len(ids) == 1


def test_category_jobs_write_the_action_quarantine(spark, data_root):
    import tempfile

    from pyspark.sql import types as T

    from shoplens import schemas
    from shoplens.plans import realtime

    folder = tempfile.mkdtemp(prefix="shoplens-quarantine-") + "/actions"
    jobs.run_category_jobs(spark, f"{data_root}/sf0.001", quarantine=folder)
    schema = T.StructType(schemas.RAW_ACTIONS.fields + [T.StructField("run", T.StringType())])
    assert spark.read.schema(schema).parquet(folder).count() == 0
    ad_folder = tempfile.mkdtemp(prefix="shoplens-quarantine-") + "/ads"
    first = realtime.ad_log_rejects(spark, f"{data_root}/sf0.001", quarantine=ad_folder).count()
    second = realtime.ad_log_rejects(spark, f"{data_root}/sf0.001", quarantine=ad_folder).count()
    assert first == second > 0
    assert spark.read.parquet(ad_folder).count() == 2 * first
