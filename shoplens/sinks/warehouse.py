"""Warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_table(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None) -> None:
    """Drop any table called ``name`` and write ``df`` as its new content (Parquet).

    ``path`` makes it an external table at that location, which must not hold data
    yet (dropping an external table leaves its files, and they are never deleted
    here); otherwise it is a managed table in the session's warehouse, whose files
    the catalog drops with it. Running it twice leaves one copy in the table."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.mode("errorifexists" if path else "overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def replace_days(df: DataFrame, name: str, path: str | None = None, day: str = "date") -> None:
    """Put the rows of ``df`` into table ``name``, one partition per ``day``. Days that ``df``
    holds are replaced whole, all others keep their rows, so a second run changes nothing.

    A missing table is created, with ``path`` as an external one at that location. Rows are dealt
    by day, and Spark splits days that are large, so a busy day is written by many tasks."""
    spark = df.sparkSession
    dealt = df.hint("rebalance", day)
    if not spark.catalog.tableExists(name):
        save_table(dealt, name, path, partition_by=[day])
        return
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        dealt.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, before)
