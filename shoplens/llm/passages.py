"""Remove passages that an earlier document already holds, byte for byte, with suffix arrays.

Every string of ``LENGTH`` bytes is assigned to an anchor inside it, chosen by content, so equal
strings have equal anchors wherever they stand. Anchors that two documents share send the text
around them to one shard; a shard sorts the suffixes of its texts by induced sorting, and runs
of suffixes with a long enough common prefix show which document holds each string first.

No shard fills up with a passage that very many documents hold. Of equal texts, a task sends on
only that of its earliest document, since the others' strings are then all known. And where too
many documents share an anchor, the strings around it are dealt one by one, by their own bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import new_array_folder, read_array, write_array
from shoplens.llm.suffixes import common_prefixes, suffix_array
from shoplens.llm.textarrays import hash_spans, mix64, text_blocks

#: Bytes of the strings that count as repeated.
LENGTH = 50
#: Bytes that choose the anchor of a string.
ANCHOR = 20
#: Never part of UTF-8 text.
_BREAK = 0xFF
#: Pieces, or bytes of pieces, that a task gathers before it sends them on.
_PIECES_AT_ONCE = 2_000_000
_BYTES_AT_ONCE = 24_000_000
#: Different pieces that may share an anchor before their strings are dealt one by one.
CROWD = 10_000
#: What a piece's earliest holder does with it: nothing, send it whole, or string by string.
_ALONE, _WHOLE, _SINGLY = range(3)
_PACKED = ("docs", "texts", "firsts", "lengths")


class Stretches(NamedTuple):
    """Runs of strings with the same anchor: first and last start, the anchor's hash, the row."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    row: np.ndarray


def _stretches(data: np.ndarray, bounds: np.ndarray) -> Stretches:
    """Split all string starts of a block by anchor: the lowest hash in the string, leftmost
    first."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return Stretches(none, none, none.view(np.uint64), none)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = hash_spans(data, at, at + ANCHOR)
    low = hashes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    width, reach = LENGTH - ANCHOR + 1, 1
    while reach * 2 <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    if reach < width:
        low = np.minimum(low[: len(low) - (width - reach)], low[width - reach :])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= bounds[row + 1])
    if not len(starts):
        return Stretches(none, none, none.view(np.uint64), none)
    new = np.flatnonzero(np.concatenate([[True], (anchor[starts[1:]] != anchor[starts[:-1]]) | (row[starts[1:]] != row[starts[:-1]])]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return Stretches(first, last, mix64(hashes[anchor[first]]), row[first])


def _shard(anchor: np.ndarray, shards: int) -> np.ndarray:
    return ((anchor >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


def _planes(values: np.ndarray) -> bytes:
    """Values byte plane by byte plane, which a shuffle compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unplane(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _gather(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of many spans, one after the other."""
    ends = np.cumsum(length)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - length), length)]


def _note_pieces(docs: DataFrame, folder: str, shards: int, crowd: int) -> None:
    """Store, by shard of its anchor, each piece that two documents hold or that shares its anchor
    with another piece: its hash, its earliest holder and what that one does with it."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            anchor, piece, doc = (np.concatenate(x) for x in zip(*held))
            # A shard needs only the lower half of its anchors.
            key = _shard(anchor, shards).astype(np.uint64) << np.uint64(32) | anchor & np.uint64(0xFFFFFFFF)
            order = np.lexsort((piece, key))
            key, piece, doc = key[order], piece[order], doc[order]
            new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (piece[1:] != piece[:-1])]))
            first = np.minimum.reduceat(doc, new)
            columns = key[new].astype(np.uint32), piece[new], first, (np.maximum.reduceat(doc, new) > first).astype(np.uint8)
            cuts = np.searchsorted(key[new] >> np.uint64(32), np.arange(shards + 1, dtype=np.uint64))
            some = np.flatnonzero(np.diff(cuts))
            packed = [pa.array([_planes(v[cuts[i] : cuts[i + 1]]) for i in some], pa.binary()) for v in columns]
            return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *packed], ["shard", "anchors", "pieces", "docs", "several"])

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, bounds in text_blocks(batch.column(1)):
                found = _stretches(data, bounds)
                if len(found.row):
                    held.append((found.anchor, hash_spans(data, found.first, found.last + LENGTH), ids[row + found.row]))
                if sum(len(a) for a, *_ in held) > _PIECES_AT_ONCE:
                    yield flush()
                    held = []
        if held:
            yield flush()

    def store(frame: pd.DataFrame) -> pd.DataFrame:
        kinds = {"anchors": np.uint32, "pieces": np.uint64, "docs": np.int64, "several": np.uint8}
        anchor, piece, doc, several = (np.concatenate([_unplane(x, kind) for x in frame[c]]) for c, kind in kinds.items())
        order = np.lexsort((piece, anchor))
        anchor, piece, doc, several = anchor[order], piece[order], doc[order], several[order]
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])]))
        shared = (np.diff(np.append(new, len(piece))) > 1) | (np.maximum.reduceat(several, new) > 0)
        anchor, piece, first = anchor[new], piece[new], np.minimum.reduceat(doc, new)
        group = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))
        different = np.bincount(group)[group]
        noted = np.flatnonzero(shared | (different > 1))
        noted = noted[np.argsort(piece[noted])]
        shard = frame["shard"].iloc[0]
        use = np.select([different > crowd, different > 1], [_SINGLY, _WHOLE], _ALONE).astype(np.uint8)
        # One file, since a task opens those of all shards.
        write_array(folder, f"notes-{shard}", np.concatenate([x[noted].view(np.uint8) for x in (piece, first, use)]))
        return pd.DataFrame({"noted": [len(noted)]})

    sent = docs.mapInArrow(send, "shard int, anchors binary, pieces binary, docs binary, several binary")
    sent.groupBy("shard").applyInPandas(store, "noted long").agg(F.sum("noted")).collect()


def _look_up(folder: str, shard: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each piece is noted, its earliest holder and what that one does with it."""
    found, holder, use = np.zeros(len(piece), bool), np.zeros(len(piece), np.int64), np.zeros(len(piece), np.uint8)
    order = np.lexsort((piece, shard))
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(shard[order])) + 1, [len(order)]])
    for here in (order[a:b] for a, b in zip(cuts, cuts[1:]) if b > a):
        name = shard[here[0]]
        notes = read_array(f"{folder}/notes-{name}.npy")
        if notes is None or not len(notes):
            continue
        size = len(notes) // 17
        noted, holders, uses = notes[: 8 * size].view(np.uint64), notes[8 * size : 16 * size].view(np.int64), notes[16 * size :]
        at = np.minimum(np.searchsorted(noted, piece[here]), len(noted) - 1)
        same = noted[at] == piece[here]
        here, at = here[same], at[same]
        found[here] = True
        holder[here] = holders[at]
        use[here] = uses[at]
    return found, holder, use


def _repeated_in_shard(frame: pd.DataFrame) -> pd.DataFrame:
    """Spans whose strings an earlier document of the shard holds too, and those that came
    without their bytes, as known before."""
    known = frame["bytes"].isna()
    spans = [_spans(frame[known])] if known.any() else []
    if not known.all():
        spans.append(_compare(frame[~known]))
    return pd.concat(spans)


def _spans(frame: pd.DataFrame) -> pd.DataFrame:
    doc, whole, first, length = (np.concatenate([_unplane(x, np.int64) for x in frame[c]]) for c in _PACKED)
    return pd.DataFrame({"doc_id": doc, "text_hash": whole, "start": first, "stop": first + length})


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    doc, whole, first, length = (np.concatenate([_unplane(x, np.int64) for x in frame[c]]) for c in _PACKED)
    data = np.frombuffer(b"".join(frame["bytes"]), np.uint8)
    start = np.cumsum(length) - length
    # Equal texts stand in the shard's text once, for the earliest document.
    order = np.lexsort((doc, hash_spans(data, start, start + length)))
    doc, whole, first, length, start = doc[order], whole[order], first[order], length[order], start[order]
    words = hash_spans(data, start, start + length)
    new = np.concatenate([[True], (words[1:] != words[:-1]) | (length[1:] != length[:-1])])
    kind = np.cumsum(new) - 1
    own, size = np.flatnonzero(new), length[new] + 1
    text = np.full(size.sum(), _BREAK, np.uint8)
    place = np.cumsum(size) - size
    inside = np.ones(len(text), bool)
    inside[place + size - 1] = False
    text[inside] = _gather(data, start[own], length[own])
    ranked = suffix_array(text, LENGTH)
    shared = common_prefixes(text, ranked)[ranked] >= LENGTH
    owner = np.repeat(doc[own], size)[ranked]
    runs = np.flatnonzero(~shared)
    earliest = np.empty(len(text), np.int64)
    earliest[ranked] = np.repeat(np.minimum.reduceat(owner, runs), np.diff(np.append(runs, len(text))))

    strings = length - LENGTH + 1
    total = np.cumsum(strings)
    which = np.repeat(np.arange(len(doc)), strings)
    offset = np.arange(total[-1]) - np.repeat(total - strings, strings)
    known = earliest[place[kind[which]] + offset] < doc[which]
    begins = np.flatnonzero(known & np.concatenate([[True], ~known[:-1] | (which[1:] != which[:-1])]))
    ends = np.flatnonzero(known & np.concatenate([~known[1:] | (which[1:] != which[:-1]), [True]]))
    row = which[begins]
    return pd.DataFrame({"doc_id": doc[row], "text_hash": whole[row], "start": first[row] + offset[begins], "stop": first[which[ends]] + offset[ends] + LENGTH})


def _deal_pieces(docs: DataFrame, folder: str, shards: int) -> DataFrame:
    """By ``shard``, the pieces to compare, and without ``bytes`` the spans whose strings earlier
    documents are known to hold."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def rows(key: np.ndarray, columns: tuple[np.ndarray, ...], data: np.ndarray | None = None) -> pa.RecordBatch:
            shard = _shard(key, shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            some = np.flatnonzero(np.diff(cuts))
            parts = [order[cuts[i] : cuts[i + 1]] for i in some]
            packed = [pa.array([_planes(v[p]) for p in parts], pa.binary()) for v in columns]
            start = np.cumsum(columns[-1]) - columns[-1]
            texts = [None if data is None else _gather(data, start[p], columns[-1][p]).tobytes() for p in parts]
            return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *packed, pa.array(texts, pa.binary())], ["shard", *_PACKED, "bytes"])

        def flush() -> Iterator[pa.RecordBatch]:
            key, text, doc, whole, first, length, data = (np.concatenate(x) for x in zip(*held))
            # Only the earliest holder here of a text sends it on.
            order = np.lexsort((doc, text))
            new = np.concatenate([[True], text[order[1:]] != text[order[:-1]]])
            earliest = np.empty_like(doc)
            earliest[order] = doc[order[new]][np.cumsum(new) - 1]
            own, known = doc == earliest, doc > earliest
            columns = doc, whole, first, length
            yield rows(key[own], tuple(x[own] for x in columns), data[np.repeat(own, length)])
            yield rows(mix64(doc[known].view(np.uint64)), tuple(x[known] for x in columns))

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, bounds in text_blocks(batch.column(1)):
                first, last, key, owner = _stretches(data, bounds)
                noted, holder, use = _look_up(folder, _shard(key, shards), hash_spans(data, first, last + LENGTH))
                if not noted.any():
                    continue
                doc, whole = ids[row + owner], hash_spans(data, bounds[:-1], bounds[1:]).view(np.int64)[owner]
                known = np.flatnonzero(noted & (holder < doc))
                if len(known):
                    apart = (first[known[1:]] != last[known[:-1]] + 1) | (owner[known[1:]] != owner[known[:-1]])
                    begin, end = known[np.append(True, apart)], known[np.append(apart, True)]
                    begins = first[begin] - bounds[owner[begin]]
                    yield rows(mix64(doc[begin].view(np.uint64)), (doc[begin], whole[begin], begins, last[end] + LENGTH - first[begin]))
                sent = np.flatnonzero(noted & (holder == doc) & (use != _ALONE))
                single = use[sent] == _SINGLY
                strings = np.where(single, last[sent] - first[sent] + 1, 1)
                offset = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
                sent, single = np.repeat(sent, strings), np.repeat(single, strings)
                start = first[sent] + offset
                length = np.where(single, start, last[sent]) + LENGTH - start
                text = hash_spans(data, start, start + length)
                held.append((np.where(single, text, key[sent]), text, doc[sent], whole[sent], start - bounds[owner[sent]], length, _gather(data, start, length)))
                size += int(length.sum())
                if size > _BYTES_AT_ONCE:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return docs.mapInArrow(send, "shard int, docs binary, texts binary, firsts binary, lengths binary, bytes binary")


def find_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start`` and ``stop`` of byte spans (they may overlap) covered by
    strings that also start in a document with a smaller id. ``docs`` has ``doc_id`` (long, never
    null) and ``text``; the hash tells rows with the same id apart."""
    spark = docs.sparkSession
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_array_folder(spark, "passages")
    _note_pieces(docs, folder, shards, crowd)
    return _deal_pieces(docs, folder, shards).groupBy("shard").applyInPandas(_repeated_in_shard, "doc_id long, text_hash long, start long, stop long")


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``kept_bytes`` (binary: what is
    left, joined; a character may be cut) and ``spans`` (the removed byte ranges, merged).

    A byte goes if it lies in a string of 50 bytes that also starts in a document with a
    smaller id, judged on the texts as they came. Null texts are empty. Ids must be integers;
    rows that repeat an id count as one document, so neither removes the other's text. Rows without
    an id come before or after no other: they keep their text and remove none. An empty table gives
    no rows, and further columns of ``docs`` are ignored. Where more than ``crowd`` different pieces
    share an anchor, their strings are compared one by one; the result is the same.

    The session's checkpoint folder must be mounted on all machines."""
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = find_repeats(rows.where("doc_id IS NOT NULL"), crowd)
    spans = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop", "text_hash"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, merged = [], []
            whole = [h for _, data, bounds in text_blocks(batch.column(1)) for h in hash_spans(data, bounds[:-1], bounds[1:]).view(np.int64).tolist()]
            for value, found, own in zip(batch.column(1), batch.column(2), whole):
                data = value.as_buffer()
                runs: list[list[int]] = []
                if found.is_valid:
                    for start, stop, of in zip(*(x.to_pylist() for x in found.values.flatten())):
                        if of != own:
                            continue
                        if runs and start <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], stop)
                        else:
                            runs.append([start, stop])
                view, edges = memoryview(data), [0, *(x for run in runs for x in run), data.size]
                kept.append(b"".join(view[a:b] for a, b in zip(edges[::2], edges[1::2])))
                merged.append([{"start": a, "stop": b} for a, b in runs])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            sizes = pa.array([v.as_buffer().size for v in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(kept, pa.binary()), pa.array(merged, kind)], ["doc_id", "n_bytes", "kept_bytes", "spans"])

    joined = rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, kept_bytes binary, spans array<struct<start: long, stop: long>>")
