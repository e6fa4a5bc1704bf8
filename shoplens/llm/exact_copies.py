"""Exact copies by deterministic block naming.

A text is cut into fixed-size blocks. Equal blocks get equal integer names, different blocks
different ones; then adjacent names are paired and the pairs named the same way, halving the
row each time, until one name identifies the whole text. A name is a 64-bit fingerprint and a
rank: every round groups and sorts the blocks behind each fingerprint, and where different
blocks share one they are numbered, so an identity never stands for two texts.

Only DataFrame functions are used. Blocks are pre-aggregated on every task before they are
shuffled, so a block that a third of all texts share is no burden."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.storage import saved

BLOCK_BYTES = 4096


def _name(print: Column, rank: Column) -> Column:
    return F.struct(print.alias("print"), rank.alias("rank"))


def _clashes(values: DataFrame, fingerprint: Callable[..., Column]) -> DataFrame:
    """Different ``value``s that share a fingerprint, numbered in sort order, without the
    first of each. All but always empty."""
    distinct = values.select("value", fingerprint("value").alias("print")).distinct()
    shared = distinct.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("print")
    order = Window.partitionBy("print").orderBy("value")
    return (
        distinct.join(shared, "print", "left_semi")
        .select("value", "print", F.row_number().over(order).alias("rank"))
        .where("rank > 1")
        .select("value", "rank")
    )


def _name_values(rows: DataFrame, fingerprint: Callable[..., Column]) -> DataFrame:
    """Turn the array ``values`` of each row into the array ``names``."""
    renamed = saved(_clashes(rows.select(F.explode("values").alias("value")), fingerprint))
    if renamed.isEmpty():
        return rows.withColumn("names", F.transform("values", lambda v: _name(fingerprint(v), F.lit(1)))).drop("values")
    each = rows.select("row_id", F.posexplode("values").alias("at", "value")).join(renamed, "value", "left")
    names = each.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("at", _name(fingerprint("value"), F.coalesce("rank", F.lit(1))).alias("name")))).alias("names")
    )
    return rows.drop("values").join(names.select("row_id", F.col("names.name").alias("names")), "row_id")


def identify(rows: DataFrame, text: str, block_bytes: int = BLOCK_BYTES, fingerprint: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Add ``identity`` to ``rows``, which have a unique ``row_id``: equal for equal texts
    and different for different ones. ``text`` itself is dropped. Empty texts are equal."""
    content = F.encode(F.col(text), "utf-8")
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.octet_length(text) - 1) / block_bytes)).cast("int")),
        lambda i: F.substring(F.col("content"), i * block_bytes + 1, F.lit(block_bytes)),
    )
    rows = rows.withColumn("content", content).withColumn("values", blocks).drop("content", text)
    rows = saved(_name_values(rows, fingerprint))
    done = rows.where(F.size("names") == 1).withColumn("identity", F.struct(F.lit(0).alias("round"), F.get("names", F.lit(0)).alias("name")))
    finished, rows, step = [done.drop("names")], rows.where(F.size("names") > 1), 0
    while not rows.isEmpty():
        step += 1
        pairs = F.transform(
            F.sequence(F.lit(0), F.floor((F.size("names") - 1) / 2).cast("int")),
            lambda i: F.struct(F.get("names", 2 * i).alias("left"), F.get("names", 2 * i + 1).alias("right")),
        )
        rows = saved(_name_values(rows.withColumn("values", pairs).drop("names"), fingerprint))
        done = rows.where(F.size("names") == 1).withColumn("identity", F.struct(F.lit(step).alias("round"), F.get("names", F.lit(0)).alias("name")))
        finished.append(done.drop("names"))
        rows = rows.where(F.size("names") > 1)
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out


def bare_text(text: str) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"\s+", "")


def mark_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES,
                fingerprint: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space, in lowercase hex).

    Texts are equal when they match after removing every character of
    ``[\\x20\\x09-\\x0D]``; null counts as empty. Of equal texts the one with most code points
    stays, then the smallest id; of fully repeated rows exactly one stays. Other columns of
    ``docs`` are not read, so their names cannot clash."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col(id).alias("doc_id"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("length"),
        bare_text(text).alias("bare"),
    ).withColumn("text_sha256", F.sha2(F.encode("bare", "utf-8"), 256))
    named = identify(rows, "bare", block_bytes, fingerprint)
    best = F.max(F.struct("length", (-F.col("doc_id")).alias("a"), (-F.col("row_id")).alias("b"))).alias("best")
    groups = named.groupBy("identity").agg(best, F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, "identity").select(
        "doc_id",
        (-F.col("best.a")).alias("keep_id"),
        "group_size",
        (F.col("row_id") == -F.col("best.b")).alias("kept"),
        "text_sha256",
    )
