"""Warehouse tables bound to fixed schemas.

Binding is a ``select`` of casts over the scan, so Catalyst still prunes columns and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.functions.ids import split_ids
from shoplens.functions.times import parse_utc_wall_time


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name_or_path: str, schema: T.StructType) -> DataFrame:
    """Scan a catalog table (by name) or a Parquet path and bind it to ``schema``.
    Columns missing from the source are an error; extra columns are dropped."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        df = spark.read.parquet(name_or_path)
    else:
        df = spark.table(name_or_path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_actions(spark: SparkSession, name_or_path: str) -> DataFrame:
    """The action log as stored: dates, times and id lists still text."""
    return read_table(spark, name_or_path, schemas.RAW_ACTIONS)


def _parsed_date(raw: DataFrame):
    exact = raw["date"].rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(exact, F.try_to_date(raw["date"], "yyyy-MM-dd"))


def _parsed_time(raw: DataFrame):
    exact = raw["action_time"].rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(exact, parse_utc_wall_time(raw["action_time"]))


def type_actions(raw: DataFrame) -> DataFrame:
    """Typed action rows: ``date`` a date, ``action_time`` a UTC timestamp and the four
    id lists ``array<bigint>``. Rows whose date or time does not parse are left out;
    :func:`action_rejects` returns them."""
    typed = raw.select(
        *[
            _parsed_date(raw).alias("date") if c == "date"
            else _parsed_time(raw).alias("action_time") if c == "action_time"
            else split_ids(c).alias(c) if c in schemas.ID_LIST_COLUMNS
            else F.col(c)
            for c in raw.columns
        ]
    )
    return typed.where(F.col("date").isNotNull() & F.col("action_time").isNotNull())


def action_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows whose ``date`` or ``action_time`` does not parse, for a quarantine table."""
    return raw.where(_parsed_date(raw).isNull() | _parsed_time(raw).isNull())


def within_logged_dates(raw: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Keep raw rows whose stored ``date`` text lies in the inclusive range.

    Text that parses as ``yyyy-MM-dd`` orders like the date it stands for, so this
    is implied by the same bound on the typed column; stating it on the stored column
    lets Spark skip Parquet row groups, or whole partitions when the log is
    partitioned by date."""
    kept = raw
    if start_date not in (None, ""):
        kept = kept.where(F.col("date") >= F.lit(str(start_date)))
    if end_date not in (None, ""):
        kept = kept.where(F.col("date") <= F.lit(str(end_date)))
    return kept


def read_actions(spark: SparkSession, name_or_path: str, start_date=None, end_date=None) -> DataFrame:
    """Typed action log, one row per stored row (repeats kept), optionally only the
    rows logged between two dates (inclusive)."""
    raw = within_logged_dates(read_raw_actions(spark, name_or_path), start_date, end_date)
    typed = type_actions(raw)
    if start_date not in (None, ""):
        typed = typed.where(F.col("date") >= F.lit(str(start_date)).cast("date"))
    if end_date not in (None, ""):
        typed = typed.where(F.col("date") <= F.lit(str(end_date)).cast("date"))
    return typed


def read_users(spark: SparkSession, name_or_path: str) -> DataFrame:
    """User table, one row per ``user_id``. Rows repeating a ``user_id`` are exact
    copies, so dropping repeated rows leaves one per user, and Spark does it as a
    hash aggregation without sorting the table."""
    return read_table(spark, name_or_path, schemas.USERS).distinct()


def read_products(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Product catalogue, names and ``extend_info`` exactly as stored."""
    return read_table(spark, name_or_path, schemas.PRODUCTS)


def read_cities(spark: SparkSession, name_or_path: str) -> DataFrame:
    """City table mapping each ``city_id`` to its name and sales area."""
    return read_table(spark, name_or_path, schemas.CITIES)
