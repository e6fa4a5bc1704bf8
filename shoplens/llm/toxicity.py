"""Toxicity as an ordered grade, by cumulative-link regression.

A text is the set of its hashed words and word beginnings. One weight vector is shared by all
thresholds between adjacent grades: P(grade > k) = sigmoid(w . x - threshold_k). The expected
severity is the sum of these probabilities.

Labels only say toxic or not. Toxic training texts are therefore graded 1 to 3 by how many
words typical of toxic texts they hold."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textarrays import NOT_A_LETTER, find_words, hash_words, text_blocks

#: Labelled texts of each class the model is fitted on, at most.
TRAINING_ROWS = 3000
GRADES = 3
BEGINNING_BYTES = 5
_BITS = 20


class OrdinalModel(NamedTuple):
    """Weights by hashed feature, and the thresholds between grades in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of rows: (first row, rows, row and feature of each distinct pair)."""
    for row, data, bounds in text_blocks(texts):
        words = find_words(data, bounds, NOT_A_LETTER)
        begins = words._replace(end=np.minimum(words.end, words.start + BEGINNING_BYTES))
        hashes = np.concatenate([hash_words(data, words), hash_words(data, begins) * np.uint64(3)])
        features = (hashes >> np.uint64(64 - _BITS)).astype(np.int64)
        owner = np.tile(words.row, 2)
        if wanted is not None:
            some = wanted[features]
            features, owner = features[some], owner[some]
        keys = np.unique((owner << _BITS) | features)
        yield row, len(bounds) - 1, keys >> _BITS, keys & ((1 << _BITS) - 1)


def fit_ordinal(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray, steps: int = 300, penalty: float = 2e-3) -> OrdinalModel:
    """Fit the model on (row, feature) pairs and a toxic flag per row."""
    size, bad = 1 << _BITS, toxic[rows]
    n_bad, n_good = max(1, toxic.sum()), max(1, (~toxic).sum())
    in_bad, in_good = np.bincount(features[bad], minlength=size), np.bincount(features[~bad], minlength=size)
    odds = np.log((in_bad + 0.5) / (n_bad + 1)) - np.log((in_good + 0.5) / (n_good + 1))
    useful = (in_bad + in_good >= 8) & (np.abs(odds) > 1.5)
    typical = (odds > 3) & (in_bad >= 8)
    hits = np.bincount(rows, typical[features], len(toxic))
    cuts = np.quantile(hits[toxic], np.arange(1, GRADES) / GRADES) if toxic.any() else np.zeros(GRADES - 1)
    grade = np.where(toxic, 1 + (hits[:, None] > cuts).sum(axis=1), 0)

    some = useful[features]
    rows, features = rows[some], features[some]
    used, column = np.unique(features, return_inverse=True)
    weights, thresholds = np.zeros(len(used)), np.linspace(0.5, 3, GRADES)
    above = grade[:, None] > np.arange(GRADES)
    share = np.where(toxic, 0.5 / n_bad, 0.5 / n_good)[:, None]
    pace = [np.zeros(len(used)), np.zeros(GRADES)]
    for _ in range(steps):
        score = np.bincount(rows, weights[column], len(toxic))
        error = (1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30))) - above) * share
        slopes = np.bincount(column, error.sum(axis=1)[rows], len(used)) + penalty * weights, -error.sum(axis=0)
        for values, slope, i in ((weights, slopes[0], 0), (thresholds, slopes[1], 1)):
            pace[i] = 0.9 * pace[i] + slope
            values -= 0.5 * pace[i]
        thresholds.sort()
    full = np.zeros(size, np.float32)
    full[used] = weights
    return OrdinalModel(full, thresholds)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
                   training_rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit on at most ``training_rows`` labelled texts of each class, picked by a hash of their
    id. Rows without a label or text are passed over."""
    known = labels.select(F.col(id).alias("id"), (F.col(label) > 0).alias("toxic")).where("id is not null and toxic is not null")
    picked = None
    for flag in (True, False):
        part = known.where(F.col("toxic") == flag).orderBy(F.xxhash64("id"), "id").limit(training_rows)
        picked = part if picked is None else picked.unionByName(part)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, row, feature in _features(batch.column(0)):
                split = np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, n)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, n), batch.column(2).slice(first, n), pa.array([s.tobytes() for s in split], pa.binary())],
                    ["id", "toxic", "features"],
                )

    texts = docs.select(F.col(text).alias("text"), F.col(id).alias("id")).where("text is not null").join(F.broadcast(picked), "id")
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.select("text", "id", "toxic").mapInArrow(extract, f"id {kind}, toxic boolean, features binary").collect()
    found.sort(key=lambda r: r.id)
    lists = [np.frombuffer(bytes(r.features), np.int32) for r in found]
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return fit_ordinal(rows, np.concatenate([np.zeros(0, np.int32), *lists]), np.array([r.toxic for r in found], bool))


def grade_toxicity(docs: DataFrame, model: OrdinalModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``severity`` (expected grade, 0 to 3), ``grade`` (the likeliest) and ``toxic``
    (a grade above 0 is likelier than not) of every row. A null or empty text is clean."""
    wanted = model.weights != 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(batch))
            for first, n, row, feature in _features(batch.column(1), wanted):
                total[first : first + n] = np.bincount(row, model.weights[feature], n)
            above = 1 / (1 + np.exp(np.clip(model.thresholds - total[:, None], -30, 30)))
            each = -np.diff(above, axis=1, prepend=1.0, append=0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(each.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0] > 0.5)],
                ["doc_id", "severity", "grade", "toxic"],
            )

    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, severity double, grade int, toxic boolean")
