"""Byte-pair encoding by speculation: a greedy longest match proposes each word's tokens, a
vectorised test asks of every adjacent pair whether merging would ever have joined across it,
and only words with a failing pair are merged exactly.

Reads the JSON file of a byte-level tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers split text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose tokens a task remembers.
REMEMBERED_WORDS = 300_000
#: Longer words are merged exactly at once.
SPECULATED_BYTES = 64
_ROW_BLOCK = 256
_NEVER = 1 << 40
#: Stands between words; it is no byte, so no token holds it.
_BORDER = "\u0100"
#: Words merged side by side.
_MERGED_AT_ONCE = 8192


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Vocabulary and merges of one tokenizer, and the encoding of single words."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *added.values()]) + 1
        self.content = [b""] * size
        for token, i in vocab.items():
            self.content[i] = token.encode() if token in added else bytes(letters[c] for c in token)
        for token, i in added.items():
            self.content[i] = token.encode()
        self.added = added
        self.byte_id = np.zeros(256, np.int64)
        self.byte_id[list(letters.values())] = [vocab[c] for c in letters]
        self.vocab_ids = sorted(vocab.values())
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.left, self.right, self.rank = (np.full(size, -1, np.int64) for _ in range(3))
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            joined = vocab[a + b]
            self.merges[vocab[a], vocab[b]] = rank, joined
            if self.rank[joined] < 0:
                self.left[joined], self.right[joined], self.rank[joined] = vocab[a], vocab[b], rank

    @cached_property
    def _proposed(self) -> ahocorasick.Automaton:
        """Finds the tokens that may be proposed: those that merging their own bytes gives back."""
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        ids = [i for i in self.vocab_ids if self.content[i]]
        for i, merged in zip(ids, self.merge_words([self.content[i] for i in ids])):
            if merged == np.int32(i).tobytes():
                found.add_word(self.content[i].decode("latin-1"), i)
        found.make_automaton()
        return found

    @cached_property
    def _merge_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs that merge, in order, their ranks, and the token that each rank makes."""
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        ranks = np.array([r for r, _ in self.merges.values()], np.int64)
        made = np.zeros(ranks.max(initial=0) + 1, np.int64)
        made[ranks] = [joined for _, joined in self.merges.values()]
        order = np.argsort(keys)
        return np.append(keys[order], np.iinfo(np.int64).max), np.append(ranks[order], _NEVER), made

    def _ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges; pairs with a negative id never do."""
        keys, ranks, _ = self._merge_table
        key = np.where((first >= 0) & (second >= 0), first << 32 | second, -1)
        at = np.searchsorted(keys, key)
        return np.where(keys[at] == key, ranks[at], _NEVER)

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding of a long word: join the pair of lowest rank, leftmost first, until
        none is left."""
        ids = self.byte_id[np.frombuffer(word, np.uint8)].tolist()
        n = len(ids)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        queue = [(*self.merges[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        queue = [(rank, i, a, b, joined) for rank, joined, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, a, b, joined = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = joined, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (pair := (ids[x], ids[y])) in self.merges:
                    rank, to = self.merges[pair]
                    heapq.heappush(queue, (rank, x, *pair, to))
        return [i for i in ids if i >= 0]

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Exact encoding of many words, as 32-bit ids; short ones are merged side by side."""
        out = [b""] * len(words)
        by_length = sorted((i for i in range(len(words)) if len(words[i]) <= SPECULATED_BYTES), key=lambda i: len(words[i]))
        for i, word in enumerate(words):
            if len(word) > SPECULATED_BYTES:
                out[i] = np.array(self.merge(word), np.int32).tobytes()
        for start in range(0, len(by_length), _MERGED_AT_ONCE):
            chosen = by_length[start : start + _MERGED_AT_ONCE]
            for i, ids in zip(chosen, self._merge_side_by_side([words[i] for i in chosen])):
                out[i] = ids
        return out

    def _merge_side_by_side(self, words: list[bytes]) -> list[bytes]:
        """One row of tokens per word; each step joins the next pair of every row."""
        made = self._merge_table[2]
        length = np.array([len(w) for w in words])
        ids = np.full((len(words), length.max(initial=0) + 2), -1)
        ids[np.arange(ids.shape[1]) < length[:, None]] = self.byte_id[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        out, row = [b""] * len(words), np.arange(len(words))
        while len(row):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(row)), at]
            done = best == _NEVER
            for i, tokens, n in zip(row[done].tolist(), ids[done].astype(np.int32), length[done].tolist()):
                out[i] = tokens[:n].tobytes()
            row, ids, ranks, length, at, best = (x[~done] for x in (row, ids, ranks, length, at, best))
            here, columns = np.arange(len(row)), np.arange(ids.shape[1] - 1)
            ids[here, at] = made[best]
            # What lies right of the joined pair moves one place to the left.
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] > at[:, None]), axis=1)
            ranks[here, at] = self._ranks(ids[here, at], ids[here, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[here, left] = self._ranks(ids[here, left], ids[here, left + 1])
            length = length - 1
        return out

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match: the tokens of all words in a row, and the word of each."""
        text = "".join([word.decode("latin-1") + _BORDER for word in words])
        found = np.array(list(self._proposed.iter_long(text)), np.int64).reshape(-1, 2)
        borders = np.cumsum([len(word) + 1 for word in words]) - 1
        return found[:, 1], np.searchsorted(borders, found[:, 0])

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of adjacent tokens as it is.

        The pieces that ever touch the border are the right ends of the first token and the
        left ends of the second. A piece lasts until the merge that makes the next larger one;
        the border falls if two such pieces merge before either is gone."""
        apart = np.ones(len(first), bool)
        a, a_gone = first, np.full(len(first), _NEVER)
        while (a >= 0).any():
            b, b_gone = second, np.full(len(first), _NEVER)
            while (live := (a >= 0) & (b >= 0)).any():
                rank = self._ranks(a, b)
                apart &= ~((rank < a_gone) & (rank <= b_gone) & (rank < _NEVER))
                b, b_gone = np.where(b >= 0, self.left[b], -1), np.where(b >= 0, self.rank[b], 0)
            a, a_gone = np.where(a >= 0, self.right[a], -1), np.where(a >= 0, self.rank[a], 0)
        return apart

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The tokens of each word, as 32-bit ids."""
        contents = {word: word.encode() for word in words}
        short = [word for word, content in contents.items() if len(content) <= SPECULATED_BYTES]
        ids, owner = self.propose([contents[word] for word in short])
        inside = owner[1:] == owner[:-1]
        pairs, place = np.unique((ids[:-1] << 32 | ids[1:])[inside], return_inverse=True)
        apart = self.stay_apart(pairs >> 32, pairs & 0xFFFFFFFF)[place]
        right = np.bincount(owner[1:][inside][~apart], minlength=len(short)) == 0
        buffer, ends = ids.astype(np.int32).tobytes(), [0, *(4 * np.cumsum(np.bincount(owner, minlength=len(short)))).tolist()]
        out = {word: buffer[start:stop] for word, start, stop, ok in zip(short, ends, ends[1:], right.tolist()) if ok}
        rest = [word for word in contents if word not in out]
        return out | dict(zip(rest, self.merge_words([contents[word] for word in rest])))


_loaded: dict[int, BytePairs] = {}


def _tokenizer(definition: Broadcast) -> BytePairs:
    """The tokenizer, built once per Python worker."""
    key = hash(definition.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(definition.value)
    return _loaded[key]


def _definition(docs: DataFrame, path: str) -> Broadcast:
    """The tokenizer file's text (1 to 10 MB, whatever the corpus), sent to every executor."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row, as the tokenizer file at ``path``
    defines them, without added start or end tokens. Special tokens written out in a text are
    encoded as such. Null and empty texts have no tokens; repeated rows are encoded alike."""
    definition = _definition(docs, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _tokenizer(definition)
        special = regex.compile("(" + "|".join(map(regex.escape, sorted(pairs.added, key=len, reverse=True))) + ")") if pairs.added else None
        fixed = {t: np.array([i], np.int32).tobytes() for t, i in pairs.added.items()}
        memory: dict[str, bytes] = {}
        for batch in batches:
            for start in range(0, len(batch), _ROW_BLOCK):
                part = batch.slice(start, _ROW_BLOCK)
                split = []
                for value in part.column(1).to_pylist():
                    value = value or ""
                    if special and special.search(value):
                        split.append([w for piece in special.split(value) for w in ([piece] if piece in fixed else WORDS.findall(piece))])
                    else:
                        split.append(WORDS.findall(value))
                if len(memory) > REMEMBERED_WORDS:
                    memory = {}
                new = set().union(*split) - memory.keys() - fixed.keys()
                memory.update(pairs.encode_words(new))
                memory.update(fixed)
                rows = [b"".join([memory[w] for w in words]) for words in split]
                bounds = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(rows), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` (which may name ``ids``) and ``text``, decoded from ``ids``; special
    tokens are written out.
    Bytes that are not UTF-8 become replacement characters; null or no ids give an empty text."""
    definition = _definition(encoded, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = _tokenizer(definition).content
        for batch in batches:
            for start in range(0, len(batch), _ROW_BLOCK):
                part = batch.slice(start, _ROW_BLOCK)
                texts = [b"".join([content[i] for i in ids or ()]).decode("utf-8", "replace") for ids in part.column(len(keep)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(texts, pa.string())], [*keep, "text"])

    rows = encoded.select(*keep, F.col("ids").alias("__ids"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "__ids")
    return rows.mapInArrow(decode, f"{fields}, text string")
