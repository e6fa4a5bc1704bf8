"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is bound from its letters'
vectors, permuted by position and multiplied; a text is the bundle (weighted sum) of its
trigrams; a language is the bundle of its texts. A text takes the language whose prototype
has the highest cosine with it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textarrays import text_blocks

DIMENSIONS = 1024
UNKNOWN = "und"
_BLOCK_BYTES = 1 << 19
_SYMBOLS = 252  # 0 is a gap between words; code points of letters are folded onto the others


@cache
def _letter_symbols() -> np.ndarray:
    """Symbol of every code point: 0 unless it is a letter."""
    points = np.arange(0x110000)
    letter = np.array([not 0xD800 <= p < 0xE000 and chr(p).isalpha() for p in range(0x110000)])
    return np.where(letter, points % (_SYMBOLS - 1) + 1, 0).astype(np.int64)


@cache
def _letter_vectors(dimensions: int) -> np.ndarray:
    """Random +-1 vectors of each symbol, permuted (rolled) for positions 0, 1 and 2."""
    draws = np.random.Generator(np.random.PCG64(11)).integers(0, 2, (_SYMBOLS, dimensions), dtype=np.int8)
    return np.stack([np.roll(draws * 2 - 1, place, axis=1) for place in (2, 1, 0)])


def _bundles(texts: pa.Array, dimensions: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of rows: (first row, unit vector of each text, whether it has a letter)."""
    symbol_of, vectors = _letter_symbols(), _letter_vectors(dimensions)
    for row, data, bounds in text_blocks(texts, _BLOCK_BYTES):
        rows = [f" {data[a:b].tobytes().decode('utf-8', 'replace').lower()} " for a, b in zip(bounds, bounds[1:])]
        symbols = symbol_of[np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(rows)), [len(t) for t in rows])
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (owner[1:] != owner[:-1])
        symbols, owner = symbols[keep], owner[keep]
        grams = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]
        inside = (owner[:-2] == owner[2:]) & (grams > 0)
        keys, counts = np.unique(owner[:-2][inside] * _SYMBOLS**3 + grams[inside], return_counts=True)
        grams, column = np.unique(keys % _SYMBOLS**3, return_inverse=True)
        weights = np.zeros((len(rows), len(grams)), np.float32)
        weights[keys // _SYMBOLS**3, column] = np.sqrt(counts)
        bound = vectors[0][grams // _SYMBOLS**2] * vectors[1][grams // _SYMBOLS % _SYMBOLS] * vectors[2][grams % _SYMBOLS]
        bundle = weights @ bound.astype(np.float32)
        length = np.linalg.norm(bundle, axis=1, keepdims=True)
        yield row, bundle / np.maximum(length, 1e-9), np.bincount(owner, symbols > 0, len(rows)) > 0


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Prototype vector of every language in ``docs``. All texts count; rows whose text or
    language is null are passed over. Each task sends one vector per language it has seen."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for row, vectors, lettered in _bundles(batch.column(0), dimensions):
                here = names[row : row + len(vectors)]
                for name in set(here[lettered]):
                    sums[name] = sums.get(name, 0) + vectors[(here == name) & lettered].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()), "vector": pa.array([v.tobytes() for v in sums.values()], pa.binary())})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(v) for v in frame.vector], axis=0)
        return pd.DataFrame({"lang": frame.lang[:1], "vector": [total.tobytes()]})

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    schema = "lang string, vector binary"
    rows = known.mapInArrow(bundle, schema).groupBy("lang").applyInPandas(add, schema).collect()
    return {r.lang: np.frombuffer(bytes(r.vector)) for r in sorted(rows, key=lambda r: r.lang)}


def predict_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id: str = "doc_id", text: str = "text",
                      dimensions: int = DIMENSIONS) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, at least 0) of every row.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when there
    is no prototype. Vectors are compared after removing what all prototypes share."""
    names = [*prototypes]
    matrix = np.array([prototypes[n] / np.linalg.norm(prototypes[n]) for n in names]).reshape(-1, dimensions)
    common = matrix.mean(axis=0) if len(names) > 1 else np.zeros(dimensions)
    matrix = matrix - common
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [UNKNOWN] * len(batch), np.zeros(len(batch))
            for row, vectors, lettered in _bundles(batch.column(1), dimensions) if names else ():
                vectors = vectors - common.astype(np.float32)
                cosine = vectors @ matrix.T / np.linalg.norm(vectors, axis=1, keepdims=True)
                top = cosine.argmax(axis=1)
                for i in np.flatnonzero(lettered):
                    best[row + i] = names[top[i]]
                    score[row + i] = min(1.0, max(0.0, cosine[i, top[i]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
