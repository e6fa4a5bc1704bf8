"""Small hand-made inputs in the stored tables' raw schemas; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from shoplens import schemas


def action(session="s1", page=1, time="2026-10-10 10:00:00", user=1, click_category=-1, click_product=-1,
           orders=None, pays=None, city=1, keyword=None, date=None):
    return (
        date or time[:10], user, session, page, time, keyword, click_category, click_product,
        orders, None, pays, None, city,
    )


def actions_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_ACTIONS)


def record(offset, value, arrival, partition=0):
    return (partition, offset, arrival, value)


def records_df(spark, rows):
    return spark.createDataFrame(rows, schemas.AD_RECORDS)


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def epoch_ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)
