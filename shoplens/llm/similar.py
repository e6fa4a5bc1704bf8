"""Exact Jaccard similarity join on word shingles, by grouped prefixes.

Documents with the same shingle set count as one. Shingles are put in one order for the whole
corpus, rare ones first; two similar sets must then share one of their first few shingles (the
prefix). Sets with the same prefix and size form a group, groups that share a prefix shingle
form a family, and within a family the members are compared by their whole sets. Large families
are cut by size and dealt to many tasks, so no task holds more than a bounded number of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import find_components
from shoplens.llm.storage import saved
from shoplens.llm.textarrays import find_words, hash_windows, hash_words, mix64, text_blocks

#: Part of all shingles (by hash) that comes first in the common order and is counted.
COUNTED_SHARE = 0.23
#: Texts of one family that a task compares with as many others.
CELL_TEXTS = 2000
#: Bits by which texts that no family needs are told apart before they are shuffled. With very many
#: families more texts get through, to be dropped afterwards.
SIEVE_BITS = 1 << 26


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of rows: (first row, sorted distinct shingle hashes row after row, row bounds).
    A text with fewer words than ``width`` has its whole word sequence as one shingle."""
    for row, data, bounds in text_blocks(texts):
        words = find_words(data, bounds)
        hashes = hash_words(data, words)
        n = np.diff(words.first)
        shingles = hash_windows(hashes, width)
        inside = words.row[: len(shingles)] == words.row[width - 1 :] if len(shingles) else np.zeros(0, bool)
        short = [(i, hash_windows(hashes[words.first[i] : words.first[i + 1]], n[i])[0]) for i in np.flatnonzero((n > 0) & (n < width))]
        values = np.concatenate([shingles[inside], np.array([h for _, h in short], np.uint64)])
        owner = np.concatenate([words.row[: len(shingles)][inside], np.array([i for i, _ in short], np.int64)])
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        values, owner = values[new], owner[new]
        yield row, values, np.searchsorted(owner, np.arange(len(bounds)))


def _summarise(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row its set's size and key, and the shingles that may belong to its prefix."""
    bound = np.uint64(int(COUNTED_SHARE * 2**64))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in shingle_sets(batch.column(1), width):
                n = np.diff(bounds)
                sums = [np.concatenate([[0], np.cumsum(mix64(values + np.uint64(s)), dtype=np.uint64)]) for s in (1, 2)]
                keys = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                counted = np.concatenate([[0], np.cumsum(values < bound)])
                counted = counted[bounds[1:]] - counted[bounds[:-1]]
                prefix = n - -(-percent * n // 100) + 1
                sent = np.minimum(n, np.maximum(counted, prefix))
                ends = np.concatenate([[0], np.cumsum(sent)])
                at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], sent)
                tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[at].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(n)), *map(pa.array, (n.astype(np.int64), *keys, counted.astype(np.int64))), tokens],
                    ["doc_id", "n", "key1", "key2", "counted", "tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(summarise, "doc_id long, n long, key1 long, key2 long, counted long, tokens array<long>")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``n`` and ``token`` for the shingles of each prefix that other sets hold too."""
    entries = sets.select("doc_id", "n", "counted", F.posexplode("tokens").alias("at", "token"))
    # Counted shingles need no position. Without one, a set's rows differ in the shingle only and
    # take up less room on their way.
    entries = entries.withColumn("at", F.when(F.col("at") >= F.col("counted"), F.col("at"))).select("doc_id", "n", "counted", "at", "token")
    common = entries.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = entries.join(common, "token").withColumn("is_counted", F.isnull("at"))
    # Of the counted shingles, those no other set holds come first, then the rarest.
    order = Window.partitionBy("doc_id", "is_counted").orderBy("sets", "token")
    every = Window.partitionBy("doc_id", "is_counted")
    alone = F.col("counted") - F.count(F.lit(1)).over(every)
    place = F.when(F.col("is_counted"), alone + F.row_number().over(order)).otherwise(F.col("at") + 1)
    length = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1
    return shared.withColumn("place", place).where(F.col("place") <= length).select("doc_id", "n", "token", length.alias("length"))


def _families(prefixes: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and ``family`` of every set that shares a prefix shingle with another."""
    lists = prefixes.groupBy("doc_id", "n", "length").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    whole = F.size("tokens") == F.col("length")
    alike = F.when(whole, F.struct(F.col("tokens"), F.lit(None).cast("long").alias("id"))).otherwise(
        F.struct(F.array().cast("array<long>").alias("tokens"), F.col("doc_id").alias("id"))
    )
    lists = saved(lists.withColumn("alike", alike))
    groups = lists.groupBy("n", "alike").agg(F.min("doc_id").alias("group"), F.first("tokens").alias("tokens"))
    members = lists.join(groups.select("n", "alike", "group"), ["n", "alike"]).select("doc_id", "n", "group")
    postings = groups.select("group", F.explode("tokens").alias("token"))
    hubs = postings.groupBy("token").agg(F.min("group").alias("hub"))
    links = find_components(postings.join(hubs, "token").select(F.col("group").alias("a"), F.col("hub").alias("b")))
    placed = members.join(links, F.col("group") == F.col("node"), "left").select("doc_id", "n", F.coalesce("component", "group").alias("family"))
    large = placed.groupBy("family").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return placed.join(large, "family")


def _cells(families: DataFrame, percent: int) -> DataFrame:
    """Deal families to cells, such that any two members whose sizes allow a link meet in one."""
    band = F.floor(F.log("n") / (1.001 * math.log(100 / percent)))
    dealt = families.withColumn("band", F.when(F.col("members") > CELL_TEXTS, band).otherwise(0))
    parts = dealt.groupBy("family", "band").agg(F.ceil(F.count(F.lit(1)) / (CELL_TEXTS / 2)).alias("parts"))
    small = F.col("members") <= CELL_TEXTS
    one = dealt.where(small).select("doc_id", "family", F.lit("").alias("cell"))
    near = parts.select("family", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"), F.col("band").alias("other"), F.col("parts").alias("other_parts"))
    many = (
        dealt.where(~small).join(parts, ["family", "band"])
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        .join(near, ["family", "band"])
        .withColumn("other_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_parts") - 1)))
    )
    here, there = F.struct("band", "part"), F.struct(F.col("other").alias("band"), F.col("other_part").alias("part"))
    return one.unionByName(many.select("doc_id", "family", F.to_json(F.array(F.least(here, there), F.greatest(here, there))).alias("cell")))


def link_sets(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """The first row reachable from each row by links, comparing all rows of a cell."""
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(n)), n)
    _, column, held = np.unique(values, return_inverse=True, return_counts=True)
    some = held[column] > 1
    owner, column = owner[some], np.unique(column[some], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(n), len(n)), np.float32)
    step, columns = max(256, (1 << 22) // max(1, len(n))), int(column[-1]) + 1 if len(column) else 0
    for start in range(0, columns, step):
        a, b = np.searchsorted(column, [start, start + step])
        block = np.zeros((len(n), min(step, columns - start)), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        shared += block @ block.T
    linked = (100 * shared >= percent * (n[:, None] + n - shared)) & (n > 0) & (n[:, None] > 0)
    root = np.full(len(n), -1)
    for row in range(len(n)):
        if root[row] < 0:
            front = np.zeros(len(n), bool)
            front[row] = True
            while front.any():
                root[front] = row
                front = linked[front].any(axis=0) & (root < 0)
    return root


def _sieve(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc_id`` is not in ``ids``, and with all others. The
    rows stay where they are: only a table of bits, of bounded size, is sent to them."""
    place = F.expr(f"pmod(xxhash64(doc_id), {SIEVE_BITS})").alias("place")
    bits = ids.select(place).groupBy(F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
    near = rows.select("*", place).join(F.broadcast(bits), F.expr("place div 64 = word"))
    return near.where("getbit(bits, int(place % 64)) = 1").select(rows.columns)


def similar_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    A set holds the distinct runs of ``width`` words, with A-Z read as a-z. Two sets link when
    ``100 * intersection >= percent * union``; the component is the smallest id reachable by
    links. Texts that are null or without a word have an empty set and link with nothing.
    Repeated rows share a component. ``id`` must be an integer."""
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = saved(_summarise(rows, width, percent))
    key = ["n", "key1", "key2"]
    # Equal sets have equal shingles, so each is sent once and kept under its smallest id.
    whole = F.min("doc_id").alias("doc_id"), F.first("counted").alias("counted"), F.first("tokens").alias("tokens")
    distinct = saved(sets.where("n > 0").groupBy(*key).agg(*whole).where("doc_id is not null"))
    firsts = distinct.select(*key, F.col("doc_id").alias("first"))
    same = saved(sets.select("doc_id", *key).join(firsts, key, "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")))
    cells = saved(_cells(_families(_prefixes(distinct, percent)), percent))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame.doc_id.to_numpy()
        parts, bounds = [], [np.zeros(1, np.int64)]
        for _, values, ends in shingle_sets(pa.array(frame.text, pa.large_string()), width):
            parts.append(values)
            bounds.append(ends[1:] + bounds[-1][-1])
        root = link_sets(np.concatenate(parts), np.concatenate(bounds), percent)
        joined = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[joined], "b": ids[root[joined]]})

    texts = _sieve(rows, cells).dropDuplicates(["doc_id"])
    links = texts.join(cells, "doc_id").groupBy("family", "cell").applyInPandas(compare, "a long, b long")
    components = find_components(links)
    return same.join(components, F.col("first") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )
