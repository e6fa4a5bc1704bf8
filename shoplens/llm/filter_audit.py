"""Audit how document filters interact: what each one removes in every order they may run in.

Each document has a mask of the filters it fails, and the mask alone decides which filter removes
it under each order. So every mask is mapped to one large integer with a field for each order and
step, set where the mask's documents go. Adding these integers up counts all outcomes of a part
of the corpus at once; fields are as wide as the largest count a part may have, so none spills
into the next."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The filters, one letter each: bit 0 of a mask is the first.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
_STEPS = len(FILTERS)
#: Bytes of a field. Counts are below 2**63.
_FIELD = 8
_COPY = 1 << FILTERS.index("E")

FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
_SYMBOLS = re.compile(rb"[#$%&*|]")
_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)


def text_mask(text: bytes) -> int:
    """Filters that a UTF-8 text fails by itself: A, fewer than 200 words; B, under half of the
    words distinct; C, over 3 % of the characters are capitals A-Z; D, any of ``#$%&*|``."""
    words = text.split()  # at the same white space as [\x20\x09-\x0D]
    capitals = len(text.translate(None, _NOT_CAPITALS))
    characters = len(text.decode("utf-8", "replace"))
    return (
        (len(words) < FEWEST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS_PERCENT * characters) << 2
        | bool(_SYMBOLS.search(text)) << 3
    )


def packed_outcomes(mask: int) -> int:
    """One field per order and step, 1 where documents with this mask are removed."""
    fields = 0
    for place, order in enumerate(ORDERS):
        step = next((i for i, name in enumerate(order) if mask >> FILTERS.index(name) & 1), None)
        if step is not None:
            fields |= 1 << 8 * _FIELD * (place * _STEPS + step)
    return fields


def unpack(fields: int) -> np.ndarray:
    """The counts of packed fields, one row per order and one column per step."""
    size = len(ORDERS) * _STEPS
    return np.frombuffer(fields.to_bytes(size * _FIELD, "little"), "<i8").reshape(len(ORDERS), _STEPS)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()]
        masks = pa.array([text_mask(t) for t in texts], pa.int32())
        digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), masks, digests], ["doc_id", "part", "mask", "digest"])


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each ``part`` fail which filters, by ``good`` and ``toxic`` label.

    Only counts are grouped by text, so a text that a third of all documents share is as cheap
    as any. Of equal texts, the rows with the smallest id pass filter E; rows without an id are
    no copies of others and make none."""
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    judged = rows.mapInArrow(_judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, part string, mask int, digest binary")
    marked = judged.join(_label_marks(labels), "doc_id", "left").na.fill(False, ["good", "toxic"])
    kind = ["digest", "part", "mask", "good", "toxic"]
    by_id = marked.groupBy(*kind, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    by_text = by_id.groupBy(*kind, F.isnull("doc_id").alias("nameless")).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first")
    )
    earliest = F.min("first").over(Window.partitionBy("digest"))
    originals = F.when(F.col("nameless"), F.col("n")).when(F.col("first") == F.col("earliest"), F.col("n_first")).otherwise(0)
    split = by_text.withColumn("earliest", earliest).withColumn("originals", originals).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("mask"), F.col("originals").alias("n")),
            F.struct(F.col("mask").bitwiseOR(_COPY).alias("mask"), (F.col("n") - F.col("originals")).alias("n")),
        )),
    )
    return split.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def _label_marks(labels: DataFrame) -> DataFrame:
    is_one = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)))
    return labels.groupBy("doc_id").agg(is_one("quality").alias("good"), is_one("toxic").alias("toxic"))


def _audit_part(packed: dict[int, int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Counts of one part of the corpus, from at most one row per mask and label."""

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        def outcomes(chosen: pd.DataFrame) -> np.ndarray:
            return unpack(sum(int(n) * packed[mask] for mask, n in zip(chosen["mask"], chosen["n"])))

        removed = outcomes(rows)
        good, toxic = outcomes(rows[rows["good"]]), outcomes(rows[rows["toxic"]])
        # The first step removes all that fail its filter, the last one those that fail no other.
        failing = {order[0]: int(row[0]) for order, row in zip(ORDERS, removed)}
        unique = {order[-1]: int(row[-1]) for order, row in zip(ORDERS, removed)}
        over_all = {f: sum(int(row[order.index(f)]) for order, row in zip(ORDERS, removed)) for f in FILTERS}
        kept = int(rows["n"].sum()) - removed.cumsum(axis=1)
        return pd.DataFrame(
            [
                (rows["part"].iloc[0], order, step + 1, kept[k, step], removed[k, step], failing[f] - removed[k, step], unique[f], good[k, step], toxic[k, step], over_all[f])
                for k, order in enumerate(ORDERS)
                for step, f in enumerate(order)
            ],
            columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"],
        )

    return audit


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` (language, empty for null), ``filter_order`` and ``step`` with the
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed before), ``unique_fails`` (failing its filter only), ``good_lost`` and ``toxic_lost``
    (removed and labelled so), and ``shapley`` (removed by its filter, summed over all orders).

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; further columns do not matter. A null text counts as empty, repeated rows count
    each, and an empty table gives no rows."""
    packed = {mask: packed_outcomes(mask) for mask in range(1 << _STEPS)}
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )
    return count_masks(docs, labels).groupBy("part").applyInPandas(_audit_part(packed), schema)
