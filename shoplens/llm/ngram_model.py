"""An interpolated, modified Kneser-Ney model of words, each judged by the words before it.

Spark counts the words and numbers them, then counts runs of ``order`` words. From each length of
runs follow the counts of the next shorter one: how many different words stand before a run. Each
reducer merges the counts of one hash range and writes them as sorted arrays to the folder all
executors share; scoring tasks map these files into memory, so executors on one machine hold one
copy and read only the pages they touch."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import new_array_folder, read_array, write_array
from shoplens.llm.textarrays import find_words, hash_words, mix64, text_blocks

END = np.uint64(0xE17D_0000_0000_0001)
#: Tokens a task merges before it sends them on.
_TOKENS_AT_ONCE = 3_000_000
_SCHEMA = "part int, keys binary, counts binary"
_ARROW = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


class Vocabulary(NamedTuple):
    """Where the arrays are. Words are numbered from 1 by hash; ``first`` has the number of the
    first word of each hash range, and one past the last word."""

    folder: str
    first: np.ndarray

    @property
    def parts(self) -> int:
        return len(self.first) - 1


class NgramModel(NamedTuple):
    """The stored arrays and the figures that hold for the whole model."""

    vocabulary: Vocabulary
    tokens: int
    words: int
    pair_types: int
    word_backoff: float
    discounts: list[np.ndarray]  # of runs of 1, 2, ... words: for counts 0, 1, 2 and more


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (words, then one end, of every row) and their number per row."""
    words = find_words(data, bounds)
    n = np.diff(words.first) + 1
    ends = np.cumsum(n)
    tokens = np.full(ends[-1], END)
    inside = np.ones(len(tokens), bool)
    inside[ends - 1] = False
    tokens[inside] = hash_words(data, words)
    return tokens, n


def _runs(ids: np.ndarray, n: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` word numbers up to each token, one row per place. An end stands before the
    first word of a text, and 0 before that."""
    place = np.arange(len(ids)) - np.repeat(np.cumsum(n) - n, n)
    runs = np.zeros((order, len(ids)), np.uint32)
    for back in range(order):
        before = np.concatenate([np.full(back, ids[-1]), ids])[: len(ids)]
        runs[order - 1 - back] = np.where(place >= back - 1, before, 0)
    return runs


def _hash(runs: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each column of word numbers."""
    out = np.zeros(runs.shape[1], np.uint64)
    for ids in runs:
        out = mix64(out + ids)
    return out


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The hash range of sorted or unsorted 64-bit keys, by their upper half."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys byte plane by byte plane, whose long runs compress well in a shuffle."""
    return np.ascontiguousarray(keys).view(np.uint8).reshape(*keys.shape, -1).transpose(0, 2, 1).tobytes()


def _unpack(packed: bytes, width: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(width, np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(kind)[:, :, 0]


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``keys`` in order and the sum of their counts."""
    if not len(counts):
        return keys, counts
    order = np.lexsort(keys[::-1])
    keys, counts = keys[:, order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
    return keys[:, first], np.add.reduceat(counts, first)


def _merge_rows(frame: pd.DataFrame, width: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([_unpack(k, width, kind) for k in frame["keys"]], axis=1)
    return _merge(keys, np.concatenate([_unpack(c, 1, np.int64)[0] for c in frame["counts"]]))


def _send(keys: np.ndarray, counts: np.ndarray, part: np.ndarray, parts: int) -> pd.DataFrame:
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    pieces = [(i, order[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pd.DataFrame({
        "part": np.array([i for i, _ in pieces], np.int32),
        "keys": [_pack(keys[:, at]) for _, at in pieces],
        "counts": [_pack(counts[None, at].astype(np.int64)) for _, at in pieces],
    })


def _figures(part: int, *figures: np.ndarray | int) -> pd.DataFrame:
    return pd.DataFrame({"part": np.array([part], np.int32), "keys": [b""], "counts": [np.hstack(figures).astype(np.int64).tobytes()]})


def _write_counts(folder: str, name: str, counts: np.ndarray) -> None:
    """One byte per count; those that need more are listed apart."""
    large = np.flatnonzero(counts >= 255)
    write_array(folder, f"large-{name}", np.stack([large, counts[large]]))
    write_array(folder, name, np.minimum(counts, 255).astype(np.uint8))


def _read_counts(folder: str, name: str, at: np.ndarray) -> np.ndarray:
    counts = read_array(f"{folder}/{name}.npy")[at].astype(np.int64)
    if (big := counts == 255).any():
        where, size = read_array(f"{folder}/large-{name}.npy")
        counts[big] = size[np.searchsorted(where, at[big])]
    return counts


def _lookup(array: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a sorted array and whether each value is there."""
    at = np.minimum(np.searchsorted(array, wanted), len(array) - 1)
    return at, array[at] == wanted


def _places(keys: np.ndarray, parts: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key, of 2 ** ``bits`` in its hash range, and the half that is stored."""
    inside = (keys >> np.uint64(32)) * np.uint64(parts) & np.uint64(0xFFFFFFFF)
    return (inside >> np.uint64(32 - bits)).astype(np.int64), keys.astype(np.uint32)


def _write_keys(folder: str, name: str, keys: np.ndarray, parts: int) -> np.ndarray:
    """Store the distinct keys of one hash range and return their order there.

    Keys lie in buckets of about eight to sixteen, so half of each is enough to tell it from the
    others: one in some 300 million keys is taken for another, however many there are."""
    bits = max(0, len(keys).bit_length() - 4)
    bucket, half = _places(keys, parts, bits)
    order = np.lexsort((half, bucket))
    write_array(folder, f"starts-{name}", np.searchsorted(bucket[order], np.arange((1 << bits) + 1)).astype(np.uint32))
    write_array(folder, name, half[order])
    return order


def _find_keys(folder: str, name: str, keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` among the stored ones and whether each is there."""
    stored = read_array(f"{folder}/{name}.npy")
    if stored is None or not len(stored):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    starts = read_array(f"{folder}/starts-{name}.npy")
    bucket, half = _places(keys, parts, (len(starts) - 1).bit_length() - 1)
    low, stop = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    high = stop
    for _ in range(int((stop - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        after = (low < high) & (stored[np.minimum(middle, len(stored) - 1)] < half)
        low, high = np.where(after, middle + 1, low), np.where(after, high, middle)
    at = np.minimum(low, len(stored) - 1)
    return at, (low < stop) & (stored[at] == half)


def _by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The hash ranges that ``keys`` touch, and the positions of their keys in rising order."""
    order = np.argsort(keys)
    cuts = np.searchsorted(_part(keys[order], parts), np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(cuts)):
        yield part, order[cuts[part] : cuts[part + 1]]


def _number(vocabulary: Vocabulary, tokens: np.ndarray, *columns: str) -> list[np.ndarray]:
    """The number of each token (0: unknown) and its values in the named arrays."""
    out = [np.zeros(len(tokens), np.int64) for _ in range(len(columns) + 1)]
    for part, here in _by_part(tokens, vocabulary.parts):
        words = read_array(f"{vocabulary.folder}/words-{part}.npy")
        if words is None:
            continue
        at, found = _lookup(words, tokens[here])
        here, at = here[found], at[found]
        out[0][here] = vocabulary.first[part] + at
        for values, name in zip(out[1:], columns):
            values[here] = read_array(f"{vocabulary.folder}/{name}-{part}.npy")[at]
    return out


def _count_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n = np.maximum(n.astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k - 0.05) for k in (1, 2, 3))])


def _learn_words(docs: DataFrame, folder: str, parts: int) -> tuple[Vocabulary, int]:
    """Store all distinct tokens with their counts; also returns the number of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = _merge(np.concatenate([k for k, _ in held])[None], np.concatenate([n for _, n in held]))
            return pa.RecordBatch.from_pandas(_send(keys, counts, _part(keys[0], parts), parts), _ARROW, preserve_index=False)

        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0)):
                held.append(np.unique(_tokens(data, bounds)[0], return_counts=True))
                size += len(held[-1][0])
                if size > _TOKENS_AT_ONCE:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    def store(frame: pd.DataFrame) -> pd.DataFrame:
        part = int(frame.part.iloc[0])
        keys, counts = _merge_rows(frame, 1, np.uint64)
        write_array(folder, f"words-{part}", keys[0])
        write_array(folder, f"word-counts-{part}", counts)
        return _figures(part, len(counts), counts.sum())

    found = docs.mapInArrow(count, _SCHEMA).groupBy("part").applyInPandas(store, _SCHEMA).select("part", "counts").collect()
    sizes, tokens = np.zeros(parts, np.int64), 0
    for row in found:
        sizes[row["part"]], n = np.frombuffer(bytes(row["counts"]), np.int64)
        tokens += int(n)
    return Vocabulary(folder, np.concatenate([[1], 1 + np.cumsum(sizes)])), tokens


def _count_runs(docs: DataFrame, vocabulary: Vocabulary, order: int) -> DataFrame:
    """Runs of ``order`` words and their counts, dealt by the words before the last."""
    parts = vocabulary.parts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            runs = np.concatenate(held, axis=1)
            runs, counts = _merge(runs, np.ones(runs.shape[1], np.int64))
            return pa.RecordBatch.from_pandas(_send(runs, counts, _part(_hash(runs[:-1]), parts), parts), _ARROW, preserve_index=False)

        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0)):
                tokens, n = _tokens(data, bounds)
                distinct, back = np.unique(tokens, return_inverse=True)
                held.append(_runs(_number(vocabulary, distinct)[0][back], n, order))
                size += len(tokens)
                if size > _TOKENS_AT_ONCE:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return docs.mapInArrow(count, _SCHEMA)


def _store_runs(runs: DataFrame, vocabulary: Vocabulary, width: int) -> DataFrame:
    """Store the runs of ``width`` words. Returns the counts of the runs without their first word:
    how many words stand before each, or its own count at the start of a text."""
    folder, parts = vocabulary.folder, vocabulary.parts

    def store(frame: pd.DataFrame) -> pd.DataFrame:
        part = int(frame.part.iloc[0])
        keys, counts = _merge_rows(frame, width, np.uint32)
        whole = keys[0] > 0
        own, n = keys[:, whole], counts[whole]
        write_array(folder, f"figures{width}-{part}", np.append(_count_counts(n), len(n)))
        if len(n):
            first = np.flatnonzero(np.concatenate([[True], (own[:-1, 1:] != own[:-1, :-1]).any(axis=0)]))
            context, total = _hash(own[:-1, first]), np.add.reduceat(n, first)
            # Most contexts stand in the texts once: the word after them says all.
            once = np.flatnonzero(total == 1)
            once = once[_write_keys(folder, f"once{width}-{part}", context[once], parts)]
            write_array(folder, f"next{width}-{part}", own[-1, first[once]])
            more = np.flatnonzero(total > 1)
            more = more[_write_keys(folder, f"contexts{width}-{part}", context[more], parts)]
            _write_counts(folder, f"totals{width}-{part}", np.concatenate([total[more], *(np.add.reduceat(v.astype(np.int64), first)[more] for v in (n == 1, n == 2, n > 2))]))
            rest = np.repeat(total > 1, np.diff(np.append(first, len(n))))
            run, n = _hash(own[:, rest]), n[rest]
            # A run's hash range is that of its context, so its own hash spreads over a single one.
            order = _write_keys(folder, f"runs{width}-{part}", run, 1)
            _write_counts(folder, f"counts{width}-{part}", n[order])
        shorter, follows = _merge(keys[1:], np.where(whole, 1, counts))
        to = _part(_hash(shorter[:-1]), parts) if width > 2 else np.searchsorted(vocabulary.first, shorter[0], "right") - 1
        return _send(shorter, follows, to, parts)

    return runs.groupBy("part").applyInPandas(store, _SCHEMA)


def learn_model(docs: DataFrame, text: str = "text", order: int = 3) -> NgramModel:
    """Count every text of ``docs`` (null: empty) and store the model in a new folder below the
    session's checkpoint folder, which must be mounted on all machines. A word is judged by the
    ``order - 1`` words before it, mixed with what fewer words say."""
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    spark = docs.sparkSession
    folder = new_array_folder(spark, "ngram-model")
    texts = docs.select(F.col(text).alias("text"))
    vocabulary, tokens = _learn_words(texts, folder, max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def store_follows(frame: pd.DataFrame) -> pd.DataFrame:
        """How many different words each word follows."""
        part = int(frame.part.iloc[0])
        ids, counts = _merge_rows(frame, 1, np.uint32)
        follows = np.zeros(vocabulary.first[part + 1] - vocabulary.first[part], np.int64)
        follows[ids[0] - vocabulary.first[part]] = counts
        write_array(folder, f"word-follows-{part}", follows)
        return _figures(part, _count_counts(follows), np.bincount(np.minimum(follows, 3), minlength=4)[1:])

    runs = _count_runs(texts, vocabulary, order)
    for width in range(order, 1, -1):
        runs = _store_runs(runs, vocabulary, width)
    found = runs.groupBy("part").applyInPandas(store_follows, _SCHEMA).select("counts").collect()
    follows = np.sum([np.zeros(7, np.int64), *(np.frombuffer(bytes(r["counts"]), np.int64) for r in found)], axis=0)
    figures = np.zeros((order + 1, 5), np.int64)
    for width in range(2, order + 1):
        for part in range(vocabulary.parts):
            if (here := read_array(f"{folder}/figures{width}-{part}.npy")) is not None:
                figures[width] += here
    discounts = [_discounts(follows[:4]), *(_discounts(n[:4]) for n in figures[2:])]
    types = int(figures[2, 4])
    return NgramModel(vocabulary, tokens, int(vocabulary.first[-1]) - 1, types, float(discounts[0][1:] @ follows[4:]) / max(1, types), discounts)


def _probabilities(model: NgramModel, tokens: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Model probability and training count of each token of some texts."""
    folder = model.vocabulary.folder
    distinct, back = np.unique(tokens, return_inverse=True)
    ids, count, follows = _number(model.vocabulary, distinct, "word-counts", "word-follows")
    low = (follows - model.discounts[0][np.minimum(follows, 3)]) / max(1, model.pair_types)
    chance = (np.maximum(low, 0) + (model.word_backoff if model.pair_types else 1.0) / (model.words + 1))[back]
    runs = _runs(ids[back], n, len(model.discounts))
    for width, discounts in enumerate(model.discounts[1:], 2):
        context = _hash(runs[-width:-1])
        run = mix64(context + runs[-1])
        parts = model.vocabulary.parts
        for part, here in _by_part(context, parts):
            at, found = _find_keys(folder, f"once{width}-{part}", context[here], parts)
            if found.any():
                single, at = here[found], at[found]
                same = read_array(f"{folder}/next{width}-{part}.npy")[at] == runs[-1, single]
                chance[single] = same * (1 - discounts[1]) + discounts[1] * chance[single]
                here = here[~found]
            at, found = _find_keys(folder, f"contexts{width}-{part}", context[here], parts)
            if not found.any():
                continue
            here, at = here[found], at[found]
            place, seen = _find_keys(folder, f"runs{width}-{part}", run[here], 1)
            times = np.zeros(len(here), np.int64)
            times[seen] = _read_counts(folder, f"counts{width}-{part}", place[seen])
            contexts = len(read_array(f"{folder}/contexts{width}-{part}.npy"))
            total, *by_count = (_read_counts(folder, f"totals{width}-{part}", at + i * contexts) for i in range(4))
            backoff = discounts[1:] @ np.array(by_count)
            chance[here] = (times - discounts[np.minimum(times, 3)] + backoff * chance[here]) / total
    return chance, count[back]


def score_texts(docs: DataFrame, model: NgramModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``base_score`` (log10 probability under smoothed word frequencies), ``score``
    (under the model) and ``perplexity``. A null text is empty and has its end only."""
    whole = model.tokens + 0.5 * (model.words + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                tokens, size = _tokens(data, bounds)
                chance, count = _probabilities(model, tokens, size)
                n = len(size)
                row = np.repeat(np.arange(n), size)
                known, base, total = (np.bincount(row, x, n) for x in (count > 0, np.log10((count + 0.5) / whole), np.log10(chance)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), *map(pa.array, (size, known.astype(np.int64), base, total, 10 ** np.minimum(300, -total / size)))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"],
                )

    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, perplexity double")
