"""Mix sources to target weights by fitting a subset of documents to each source's budget.

Each source gets a word budget. Whole passes over the source fill most of it; for the rest,
documents are counted by exact length, every length gives its proportional share, and
bounded-knapsack dynamic programming over the remaining counts closes the gap to the word.
Which documents of a length are taken is decided by a seeded order."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
#: Words that the dynamic programme deals out anew at first; more follow until the fit is best.
FIRST_WINDOW = 1 << 15
#: Documents of one source and length that are put in order by one task.
RANKED_TOGETHER = 50_000


def fit_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """Split ``total`` by weight; a share stops at ``most`` times its size and its excess is
    split again among the others."""
    target = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size > 0]
    while free:
        left = total - sum(target[i] for i in range(len(sizes)) if i not in free)
        weight = sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] / weight > most * sizes[i]]
        if not over:
            for i in free:
                target[i] = left * weights[i] / weight
            break
        for i in over:
            target[i] = float(most * sizes[i])
        free = [i for i in free if i not in over]
    return target


def fit_budget(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come as close to
    ``budget`` from below as the counts allow.

    Most of the budget is dealt out in proportion, the rest by dynamic programming. If that
    misses the budget, a larger rest is dealt out anew, in the end all of it. With many documents
    the first rest is enough; with few, the whole budget is small."""
    unit = math.gcd(*(n for n, c in zip(lengths, counts) if c))
    lengths, budget = [n // unit if unit else 0 for n in lengths], budget // unit if unit else 0
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    best, most, window = [0] * len(lengths), -1, FIRST_WINDOW
    while most < budget:
        shared = max(0, budget - window)
        take = _close_gap(lengths, counts, budget, [c * shared // total if n else 0 for n, c in zip(lengths, counts)], window if shared else budget)
        words = sum(n * t for n, t in zip(lengths, take))
        if words > most:
            best, most = take, words
        if not shared:
            break
        window *= 8
    return best


def _close_gap(lengths: Sequence[int], counts: Sequence[int], budget: int, take: list[int], window: int) -> list[int]:
    """Add to ``take`` until its words are as near to ``budget`` as the counts left allow. Long
    documents fill what lies beyond ``window``, which rounding leaves there."""
    left = budget - sum(n * t for n, t in zip(lengths, take))
    order = sorted((i for i, n in enumerate(lengths) if n), key=lambda i: -lengths[i])
    for i in order:
        if left <= window:
            break
        more = max(0, min(counts[i] - take[i], (left - window // 2) // lengths[i]))
        take[i] += more
        left -= more * lengths[i]
    # Bit b of `reach` is set when the documents seen so far can make exactly b words.
    mask, reach, steps = (1 << (left + 1)) - 1, 1, []
    for i in reversed(order):
        free, pack = min(counts[i] - take[i], left // lengths[i]), 1
        while free > 0 and not reach >> left & 1:
            pack = min(pack, free)
            steps.append((i, pack, reach))
            reach |= reach << (pack * lengths[i]) & mask
            free, pack = free - pack, pack * 2
        if reach >> left & 1:
            break
    at = reach.bit_length() - 1
    for i, pack, before in reversed(steps):
        if not before >> at & 1:
            take[i] += pack
            at -= pack * lengths[i]
    return take


def _fit_sources(frame: pd.DataFrame) -> pd.DataFrame:
    """Documents to take once more than the whole passes, for each length of one source."""
    frame = frame.sort_values("size")
    budget = round(frame.target.iloc[0]) - int(frame.passes.iloc[0]) * int(frame.source_size.iloc[0])
    frame["quota"] = fit_budget(frame["size"].tolist(), frame.n.tolist(), max(0, budget))
    return frame[["source_key", "size", "n", "quota"]]


def source_table(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per source: its size, target and whole passes. Only one row per source
    passes through the task that splits the total."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        frame = pd.concat(frames)
        named = frame.source_key.str.startswith("s")
        frame = frame.assign(last=~named).sort_values(["last", "source_key"], key=lambda c: c if c.name == "last" else c.map(lambda s: s.encode("utf-8", "surrogatepass")))
        source_sizes = [int(x) for x in frame.source_size]
        total = share * sum(source_sizes)
        frame["target"] = fit_targets(source_sizes, [weights[i % len(weights)] for i in range(len(frame))], total)
        frame["passes"] = [int(t // s) if s else 0 for t, s in zip(frame.target, source_sizes)]
        yield frame[["source_key", "source_size", "target", "passes"]]

    per_source = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")).coalesce(1)
    return per_source.mapInPandas(split, "source_key string, source_size long, target double, passes int")


def mix_documents(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text",
                  weights: Sequence[float] = WEIGHTS, share: float = SHARE, seed: int = 17) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size`` (words), ``source_size``, ``target``
    (both of its source) and ``taken`` (words the mix takes, repeats counted).

    Sources, in code-point order with null last, get ``weights`` in turn and share ``share``
    times all words. A document is taken as often as the whole passes, or once more. Null or
    empty texts have size 0 and are never taken; repeated rows count each; reruns agree
    (order within a length follows a hash of the id and ``seed``)."""
    key = F.when(F.col(source).isNull(), F.lit("n")).otherwise(F.concat(F.lit("s"), F.col(source)))
    sizes = saved(
        docs.select(
            F.col(id).alias("doc_id"),
            key.alias("source_key"),
            F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\S+")).cast("long").alias("size"),
        )
    )
    sources = saved(source_table(sizes, weights, share))
    counts = sizes.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("n"))
    quotas = saved(
        counts.join(sources, "source_key")
        .groupBy("source_key")
        .applyInPandas(_fit_sources, "source_key string, size long, n long, quota long")
    )
    # Order the documents of a source and length in slices, so that no slice is large.
    sliced = sizes.join(quotas, ["source_key", "size"]).select(
        "*",
        F.xxhash64(F.lit(seed), "doc_id").alias("order"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.ceil(F.col("n") / RANKED_TOGETHER)).alias("slice"),
    )
    before = (
        sliced.groupBy("source_key", "size", "slice").agg(F.count(F.lit(1)).alias("in_slice"))
        .withColumn("before", F.sum("in_slice").over(Window.partitionBy("source_key", "size").orderBy("slice")) - F.col("in_slice"))
        .where("before > 0")
        .drop("in_slice")
    )
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "slice").orderBy("order", "doc_id"))
    ranked = sliced.withColumn("rank", rank).join(before, ["source_key", "size", "slice"], "left")
    extra = (F.col("rank") + F.coalesce("before", F.lit(0)) <= F.col("quota")).cast("long")
    return ranked.join(sources, "source_key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("passes") + extra)).alias("taken")
    )
