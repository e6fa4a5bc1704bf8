"""Compress vectors to a few bytes each: cut every vector into parts and name each part by the
nearest entry of a codebook learnt for its position.

The distinct parts of a block of rows form a trie, one component per level. A depth-first walk
adds each component's squared distance to every codebook entry once per trie node, so parts with
a common beginning share that work; a leaf takes the nearest entry and weighs in as often as
its part occurs. All arithmetic is exact, in integers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vector components are multiplied by this and rounded down.
SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Rows whose parts form one trie; the walk holds ENTRIES distances for each of them.
_ROW_BLOCK = 8192
#: Up to this size, squared distances are exact as doubles, which are faster.
_EXACT_AS_DOUBLE = 1 << 22


class VectorCodec(NamedTuple):
    """``codebooks[part, entry]`` holds an entry's integer components."""

    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, written in decimal and joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted distinct ``parts``, the index of the nearest entry (the lower one of two) and
    its squared distance."""
    count, width = parts.shape
    kind = np.float64 if max(np.abs(parts).max(), np.abs(entries).max()) < _EXACT_AS_DOUBLE else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    # The level at which each part leaves the path of the one before it.
    branch = np.zeros(count, np.int64)
    branch[1:] = (parts[1:] != parts[:-1]).argmax(axis=1)
    nearest, distance = np.empty(count, np.int64), np.empty(count, np.int64)
    nodes = [(0, count, 0, np.zeros(len(entries), kind))]
    while nodes:
        start, stop, level, shared = nodes.pop()
        starts = np.append(start, start + 1 + np.flatnonzero(branch[start + 1 : stop] == level))
        stops = np.append(starts[1:], stop)
        below = shared + (parts[starts, level, None] - entries[:, level]) ** 2
        alone = stops - starts == 1
        if alone.any():
            rows, total = starts[alone], below[alone]
            for rest in range(level + 1, width):
                total += (parts[rows, rest, None] - entries[:, rest]) ** 2
            nearest[rows] = total.argmin(axis=1)
            distance[rows] = total[np.arange(len(rows)), nearest[rows]]
        nodes += [(starts[i], stops[i], level + 1, below[i]) for i in np.flatnonzero(~alone)]
    return nearest, distance


def _whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """One row of scaled integer components per vector. They are held within bounds that keep
    any sum of squared distances below 2**63."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    most = 2.0 ** ((62 - width.bit_length()) // 2 - 1)
    return np.clip(np.floor(values * SCALE), -most, most).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], column: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BLOCK):
            block = batch.slice(start, _ROW_BLOCK)
            yield block, _whole_numbers(block.column(column), width)


def usable_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, ``vector`` and the columns ``keep`` of rows whose vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vectors.where(finite & (F.size(vector) > 0)).select(F.col(id).alias("vec_id"), F.col(vector).alias("vector"), *keep)


def learn_codec(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodec | None:
    """Learn a codebook for each of ``parts`` equal parts from all usable vectors.

    Codebooks start as the parts of the ``entries`` smallest ids. Each round gives every part to
    its nearest entry, then moves each entry to the mean of its parts, rounded down; entries
    without parts stay. Rows with a null vector or one with null or non-finite components are
    left out, and so are vectors of another length than that of the smallest id; without any
    usable row there is no codec. Repeated rows count each."""
    usable = usable_vectors(vectors, id, vector)
    first = usable.orderBy("vec_id", "vector").limit(entries).toPandas()["vector"].tolist()
    if not first:
        return None
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    start = _whole_numbers(pa.array([v for v in first if len(v) == length]), length)
    books = start.reshape(-1, parts, width).transpose(1, 0, 2)
    rows = usable.where(F.size("vector") == length).select("vector")
    sums = [F.sum(F.get("total", F.lit(i))).alias(f"s{i}") for i in range(width)]
    for _ in range(rounds):
        # One row for each part and entry from every task, and one in all comes to the driver.
        found = rows.mapInArrow(_member_sums(books), "part int, entry int, n long, total array<long>")
        moved = books.copy()
        for part, entry, n, *total in found.groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
            moved[part, entry] = [s // n for s in total]
        books = moved
    return VectorCodec(books)


def _member_sums(books: np.ndarray):
    """Per task, how many parts each entry is nearest to, and their sum."""
    parts, entries, width = books.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for _, rows in _blocks(batches, 0, parts * width):
            for part in range(parts):
                distinct, times = np.unique(rows[:, part * width : (part + 1) * width], axis=0, return_counts=True)
                nearest, _ = nearest_entries(distinct, books[part])
                np.add.at(n[part], nearest, times)
                np.add.at(total[part], nearest, distinct * times[:, None])
        part, entry = np.nonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(n[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"],
        )

    return count


def encode_vectors(vectors: DataFrame, codec: VectorCodec | None, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte per part) and ``error`` (squared distances to
    the entries, summed) of every row that :func:`learn_codec` would use. Repeated rows give
    equal codes; without a codec there are no rows."""
    rows = usable_vectors(vectors.withColumnRenamed(label, "__label"), id, vector, keep=("__label",)).select("vec_id", F.col("__label").alias("label"), "vector")
    books = codec.codebooks if codec else np.zeros((1, 1, 0), np.int64)
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, numbers in _blocks(batches, 2, parts * width):
            codes, error = np.empty((len(block), parts), np.uint8), np.zeros(len(block), np.int64)
            for part in range(parts):
                distinct, place = np.unique(numbers[:, part * width : (part + 1) * width], axis=0, return_inverse=True)
                nearest, distance = nearest_entries(distinct, books[part])
                codes[:, part] = nearest[place.ravel()]
                error += distance[place.ravel()]
            packed = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), packed, pa.array(error)], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.where(F.size("vector") == parts * width).mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def decode_vectors(codes: DataFrame, codec: VectorCodec) -> DataFrame:
    """``vec_id`` and the approximate ``vector`` that each ``code`` stands for."""
    books = [F.array(*(F.array(*(F.lit(float(x) / SCALE) for x in entry)) for entry in book)) for book in codec.codebooks.tolist()]
    byte = lambda part: F.conv(F.substring(F.hex("code"), 2 * part + 1, 2), 16, 10).cast("int")
    return codes.select("vec_id", F.concat(*(F.get(book, byte(part)) for part, book in enumerate(books))).alias("vector"))
