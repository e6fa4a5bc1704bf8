"""Byte-pair encoding as a finite-state transducer, for vocabularies given as token ranks.

Merging the pair of lowest rank again and again gives the one sequence of tokens in which no
merge ever crosses a border between neighbours. So a word can be read byte by byte: a thread
follows every token that may be under way, and a token that ends here is taken if it stays apart
from the one before it. The threads together are one state of a deterministic transducer, which
puts out the token that ends with each byte. States and transitions are built when a text first
needs them.

Most new words of a text are short and lead to states that no other word uses. Such words are read
side by side instead, one byte of each at a time, and their threads are followed as they are.

Decoding is a state machine too: its state is the unfinished character at the end."""

from __future__ import annotations

import base64
import codecs
import gc
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.bpe import WORDS
from shoplens.llm.textarrays import text_blocks

#: States that a task builds, and letters of the words that it remembers, before it starts anew.
MOST_STATES = 60_000
REMEMBERED_LETTERS = 4_000_000
#: Words up to this many bytes are read side by side, and so many of them at once.
SHORT_WORD = 64
_SIDE_BY_SIDE = 16_384
#: Answers about pairs of tokens that are kept for reading side by side, as a power of two.
_PAIR_BITS = 20
_ROW_BLOCK = 256
_NEVER = 1 << 40
_SPREAD, _MOST = np.int64(0x1E3779B97F4A7C15), np.int64(2**63 - 1)


class Ranks:
    """The tokens of a vocabulary as a tree of bytes, and which of them stay apart."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.content = {i: token for token, i in ranks.items()}
        self._merges: dict[int, list[tuple[int, bytes, bytes]]] = {}
        token_at = {}
        for token, i in ranks.items():
            whole, merges = self._merge(token)
            if whole:
                token_at[token], self._merges[i] = i, merges
        inner = {b"": None} | {token[:end]: None for token in ranks for end in range(1, len(token))}
        #: Places that others follow have the lowest numbers.
        places = {text: place for place, text in enumerate(inner | dict.fromkeys(ranks))}
        #: By place and byte: the place that follows, whether any follows that one, and the token
        #: that ends there if merging its bytes gives it back, else -1.
        self.next = {
            places[text[:-1]] << 8 | text[-1]: (place, text in inner, token_at.get(text, -1)) for text, place in places.items() if text
        }
        # The same as arrays, which take a byte in two halves to stay small.
        moves = np.array(list(self.next), np.int64)
        halves, row = np.unique(moves >> 4, return_inverse=True)
        self.inner, self._first_half = len(inner), np.zeros(len(inner) << 4, np.int32)
        self._first_half[halves] = np.arange(1, len(halves) + 1)
        self._second_half = np.full(len(halves) + 1 << 4, -1, np.int32)
        self._second_half[row + 1 << 4 | moves & 15] = [place for place, _, _ in self.next.values()]
        self.token_at = np.array([token_at.get(text, -1) for text in places], np.int32)
        self.sizes = np.zeros(max(self.content, default=0) + 1, np.int64)
        self.sizes[list(self.content)] = list(map(len, self.content.values()))
        #: Pairs of tokens met lately, each with its answer in the lowest bit.
        self._pairs = np.full(1 << _PAIR_BITS, -1, np.int64)
        self.forget()

    def forget(self) -> None:
        """Drop the answers about pairs, which grow with the texts read."""
        self.known_apart: dict[int, bool] = {}

    def _merge(self, content: bytes) -> tuple[bool, list[tuple[int, bytes, bytes]]]:
        """Whether merging leaves one piece, and the merges in order: the rank of each, with
        the first and the last piece that it leaves. The first entry stands for no merge."""
        pieces = [content[i : i + 1] for i in range(len(content))]
        pairs = [self.ranks.get(content[i : i + 2], _NEVER) for i in range(len(content) - 1)]
        steps = [(-1, pieces[0], pieces[-1])]
        while pairs and (rank := min(pairs)) < _NEVER:
            i = pairs.index(rank)
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = self.ranks.get(pieces[i - 1] + pieces[i], _NEVER)
            if i < len(pairs):
                pairs[i] = self.ranks.get(pieces[i] + pieces[i + 1], _NEVER)
            steps.append((rank, pieces[0], pieces[-1]))
        return len(pieces) == 1, [*steps, (_NEVER, b"", b"")]

    def apart(self, a: int, b: int) -> bool:
        """Whether merging the bytes of two tokens together gives the same two tokens: both are
        merged side by side, unless a pair across their border comes first."""
        known = self.known_apart.get(a << 32 | b)
        if known is None:
            known = self.known_apart[a << 32 | b] = self._stay_apart(self._merges[a], self._merges[b])
        return known

    def follow(self, places: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The places that follow these, each by its byte, or -1."""
        return self._second_half[self._first_half[places << 4 | data >> 4] << 4 | data & 15]

    def all_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """:meth:`apart` for many pairs. Any token stays apart from the start of a word, -1."""
        pairs = a.astype(np.int64) << 31 | b
        slots = (pairs * _SPREAD & _MOST) >> (63 - _PAIR_BITS)
        known = self._pairs[slots]
        out = (known & 1 == 1) | (a < 0)
        unknown = np.flatnonzero((known >> 1 != pairs) & (a >= 0))
        if len(unknown):
            new, where = np.unique(pairs[unknown], return_inverse=True)
            merges = self._merges
            answers = np.array([self._stay_apart(merges[pair >> 31], merges[pair & 0x7FFFFFFF]) for pair in new.tolist()])[where]
            out[unknown] = answers
            self._pairs[slots[unknown]] = pairs[unknown] << 1 | answers
        return out

    def _stay_apart(self, left: list[tuple[int, bytes, bytes]], right: list[tuple[int, bytes, bytes]]) -> bool:
        i = j = 0
        while True:
            across = self.ranks.get(left[i][2] + right[j][1], _NEVER)
            in_left, in_right = left[i + 1][0], right[j + 1][0]
            # Of equal pairs the leftmost is merged first.
            if across < in_left and across <= in_right:
                return False
            if in_left == in_right == _NEVER:
                return True
            if in_left <= in_right:
                i += 1
            else:
                j += 1


class Transducer:
    """Reads the bytes of a word and puts out, for each, the token that ends there.

    A state is its threads, each as (place in the tree of tokens, the token before it). That token
    is -1 at the start of a word. Going back from the end of the word, token by token, gives its
    tokens, so states need not hold what lies further back, and different words share them."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self._restart()

    def _restart(self) -> None:
        """Forget everything but the start of a word."""
        self.ranks.forget()
        start = ((0, -1),)
        self.numbers, self.states, self.moves = {start: 0}, [start], [{}]

    def _build(self, number: int, byte: int) -> tuple[int, int]:
        """The state that follows, and the token that ends with this byte."""
        step, known, apart = self.ranks.next.get, self.ranks.known_apart.get, self.ranks.apart
        left, ended = [], -1
        for place, before in self.states[number]:
            found = step(place << 8 | byte)
            if found is not None:
                place, goes_on, token = found
                if token >= 0 and ended < 0 and (before < 0 or known(before << 32 | token) or apart(before, token)):
                    ended = token
                if goes_on:
                    left.append((place, before))
        if ended < 0:
            raise ValueError(f"no token for byte {byte}")
        left.append((0, ended))
        state, moves = tuple(left), self.moves[number]
        if len(self.states) > MOST_STATES:
            self._restart()
        following = self.numbers.setdefault(state, len(self.states))
        if following == len(self.states):
            self.states.append(state)
            self.moves.append({})
        moves[byte] = following, ended
        return following, ended

    def encode(self, word: bytes) -> list[int]:
        """Tokens of one word. A word that is itself a token is that token."""
        if word in self.ranks.ranks:
            return [self.ranks.ranks[word]]
        if not word:
            return []
        state, ends = 0, []
        for byte in word[:-1]:
            state, token = self.moves[state].get(byte) or self._build(state, byte)
            ends.append(token)
        ends.append(self._finish(state, word[-1]))
        out, at = [], len(word)
        while at:
            out.append(ends[at - 1])
            at -= len(self.ranks.content[out[-1]])
        return out[::-1]

    def encode_all(self, words: Sequence[bytes]) -> list[bytes]:
        """Tokens of many words, each as 32-bit little-endian numbers."""
        out, short, ranks = [b""] * len(words), [], self.ranks.ranks
        for i, word in enumerate(words):
            if 0 < len(word) <= SHORT_WORD and word not in ranks:
                short.append(i)
            else:
                out[i] = np.array(self.encode(word), "<u4").tobytes()
        for start in range(0, len(short), _SIDE_BY_SIDE):
            chosen = short[start : start + _SIDE_BY_SIDE]
            for i, tokens in zip(chosen, self._side_by_side([words[i] for i in chosen])):
                out[i] = tokens
        return out

    def _side_by_side(self, words: list[bytes]) -> Iterator[bytes]:
        ranks, data = self.ranks, np.frombuffer(b"".join(words), np.uint8)
        bounds = np.cumsum([0, *map(len, words)])
        goes_on = np.ones(len(data), bool)
        goes_on[bounds[1:] - 1] = False
        ended = np.full(len(data), -1, np.int32)  # the token that ends with each byte
        # Where each word is read, and its threads: where, the place in the tree, the token before.
        heads = at = bounds[:-1]
        place, before = np.zeros(len(at), np.int32), np.full(len(at), -1, np.int32)
        while len(heads):
            place = ranks.follow(place, data[at])
            found = np.flatnonzero(place >= 0)
            at, place, before = at[found], place[found], before[found]
            token = ranks.token_at[place]
            whole = np.flatnonzero(token >= 0)
            taken = whole[ranks.all_apart(before[whole], token[whole])]
            ended[at[taken]] = token[taken]
            if (missing := ended[heads] < 0).any():
                raise ValueError(f"no token for byte {data[heads[missing][0]]}")
            heads = heads[goes_on[heads]]
            left = np.flatnonzero((place < ranks.inner) & goes_on[at])
            place = np.concatenate([place[left], np.zeros(len(heads), np.int32)])
            before = np.concatenate([before[left], ended[heads]])
            at, heads = np.concatenate([at[left], heads]) + 1, heads + 1
        # Going back from the end of each word gives the tokens that it consists of.
        used, start, end = np.zeros(len(data), bool), bounds[:-1], bounds[1:]
        while len(end):
            used[end - 1] = True
            end = end - ranks.sizes[ended[end - 1]]
            left = end > start
            start, end = start[left], end[left]
        places = np.flatnonzero(used)
        tokens = ended[places].astype("<u4").tobytes()
        return (tokens[4 * start : 4 * stop] for start, stop in pairwise(np.searchsorted(places, bounds).tolist()))

    def _finish(self, number: int, byte: int) -> int:
        """The token that ends with the last byte of a word; no state follows."""
        step, apart = self.ranks.next.get, self.ranks.apart
        for place, before in self.states[number]:
            found = step(place << 8 | byte)
            if found is not None and (token := found[2]) >= 0 and (before < 0 or apart(before, token)):
                return token
        raise ValueError(f"no token for byte {byte}")


class Utf8Stream:
    """Turns tokens into text as they come; what does not end with a whole character waits."""

    def __init__(self, content: dict[int, bytes]):
        self.content = content
        self._machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, tokens: Sequence[int]) -> str:
        """The characters that these tokens complete."""
        return self._machine.decode(b"".join(map(self.content.get, tokens, repeat(b""))))

    def close(self) -> str:
        """What is left, with a replacement character for unfinished ones."""
        rest = self._machine.decode(b"", final=True)
        self._machine.reset()
        return rest


_loaded: dict[int, Ranks] = {}


def _ranks(definition: Broadcast) -> Ranks:
    """The vocabulary, built once per Python worker."""
    key = hash(definition.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Ranks({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.value.splitlines())})
    return _loaded[key]


def _definition(df: DataFrame, path: str) -> Broadcast:
    """The rank file (about 1 MB, whatever the corpus), sent to every executor."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_ranked(docs: DataFrame, path: str, words: regex.Pattern = WORDS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``tokens`` of every row: its token ids one after another, as 32-bit
    little-endian numbers. ``path`` names a file with a base64 token and its rank on each line;
    each match of ``words`` is encoded by itself, and no special tokens are known.

    Null and empty texts have no tokens, repeated rows are encoded alike, an empty table stays
    empty, and other columns of ``docs`` do not matter. Bytes that are no UTF-8 are read as
    replacement characters."""
    definition = _definition(docs, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, memory, letters = Transducer(_ranks(definition)), {}, 0
        gc.disable()  # words and states hold no cycles, and looking for some takes time
        try:
            for batch in batches:
                for row, data, bounds in text_blocks(batch.column(1)):
                    texts = [data[start:stop].tobytes().decode("utf-8", "replace") for start, stop in zip(bounds, bounds[1:])]
                    found = [words.findall(text) for text in texts]
                    new = list(set().union(*found) - memory.keys())
                    memory.update(zip(new, machine.encode_all([word.encode() for word in new])))
                    letters += sum(map(len, new))
                    rows = pa.array([b"".join([memory[word] for word in of_row]) for of_row in found], pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(rows)), rows], ["doc_id", "tokens"])
                    if letters > REMEMBERED_LETTERS:
                        memory, letters = {}, 0
        finally:
            gc.enable()

    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens binary")


def decode_ranked(encoded: DataFrame, path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``text``, decoded from ``tokens`` as :func:`encode_ranked` gives
    them. Null or no tokens give an empty text, ids outside the vocabulary nothing; bytes that are
    no UTF-8 become replacement characters."""
    definition = _definition(encoded, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = Utf8Stream(_ranks(definition).content)
        for batch in batches:
            for start in range(0, len(batch), _ROW_BLOCK):
                part, texts = batch.slice(start, _ROW_BLOCK), []
                for tokens in part.column(len(keep)).to_pylist():
                    texts.append(stream.feed(np.frombuffer(tokens or b"", "<u4").tolist()) + stream.close())
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(texts, pa.string())], [*keep, "text"])

    rows = encoded.select(*keep, F.col("tokens").alias("__tokens"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "__tokens")
    return rows.mapInArrow(decode, f"{fields}, text string")
