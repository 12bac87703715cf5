"""Quality of whole texts from supervised subword embeddings.

Every word and every run of three to five bytes within a word, its outer blanks included,
has a learned vector, found by hash. A document is the average of its vectors; a linear
layer and a softmax turn it into the probability of good quality. Vectors and layer are
trained together by stochastic gradient descent in numpy.

A word that repeats the one before it counts as a token of its own kind, whatever the
word, and every document ends with one more token, so an empty text can be scored too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfit.llm.words import hashed_words, running_hash, text_slices

BUCKET_BITS = 16
NGRAMS = (3, 4, 5)
#: At most so many labelled documents are learned from.
TRAIN_ROWS = 4_000
_AGAIN, _END = 0, 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _SPREAD) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def tokens(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every token, one kind of token at a time."""
    words, edges = hashed_words(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(edges))
    bucket = _bucket(words)
    bucket[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])] = _AGAIN
    yield row, bucket
    sums, down = running_hash(data)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    blanks = np.concatenate([[0], np.cumsum(_BLANK[data], dtype=np.int32)])
    for size in NGRAMS:
        last = len(data) - size + 1
        if last > 0:
            whole = (row[:last] == row[size - 1 :]) & (blanks[size - 1 : -1] == blanks[1 : last + 1])
            start = np.flatnonzero(whole)
            yield row[start], _bucket((sums[start + size] - sums[start]) * down[start] + np.uint64(size))
    yield np.arange(len(offsets) - 1), np.full(len(offsets) - 1, _END)


@dataclass
class Model:
    """What each token adds to the logit of good quality, before averaging."""

    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        out = np.zeros(len(column))
        for at, data, offsets in text_slices(column):
            size = len(offsets) - 1
            total, count = np.zeros(size), np.zeros(size)
            for row, bucket in tokens(data, offsets):
                total += np.bincount(row, self.weights[bucket], size)
                count += np.bincount(row, minlength=size)
            out[at : at + size] = 1 / (1 + np.exp(-np.clip(total / count, -50, 50)))
        return out


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int = 8, epochs: int = 4, rate: float = 10.0, seed: int = 5) -> Model:
    """Train on (buckets, shares) of each document and its label, 0 or 1.

    Without documents of both labels every score is the share of label 1, or a half.
    """
    if not len(labels) or labels.min() == labels.max():
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        return Model(np.full(1 << BUCKET_BITS, np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / width, 1 / width, (1 << BUCKET_BITS, width)).astype(np.float32)
    layer = np.zeros((2, width), np.float32)
    steps = epochs * len(labels)
    for step in range(steps):
        if step % len(labels) == 0:
            order = random.permutation(len(labels))
        i = order[step % len(labels)]
        buckets, shares = features[i]
        document = shares @ vectors[buckets]
        chance = np.exp(layer @ document - (layer @ document).max())
        wrong = -chance / chance.sum()
        wrong[labels[i]] += 1
        now = np.float32(rate * (1 - step / steps))
        back = wrong @ layer
        layer += np.float32(0.05) * now * np.outer(wrong, document)
        vectors[buckets] += now * np.outer(shares, back)
    return Model((vectors @ (layer[1] - layer[0])).astype(np.float64))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAIN_ROWS) -> Model:
    """Learn from the whole texts of at most `rows` of the documents that `labels` marks with
    0 or 1, picked by the hash of their key. Tasks turn texts into tokens; the texts
    themselves don't leave them. Rows without a key or label are not learned from."""
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("__key"), F.col(label).cast("int").alias("__label"))
    marked = F.broadcast(marked.orderBy(F.xxhash64("__key"), "__key").limit(rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_slices(batch.column(1)):
                row, bucket = (np.concatenate(c) for c in zip(*tokens(data, offsets)))
                pairs, times = np.unique(row.astype(np.int64) << BUCKET_BITS | bucket, return_counts=True)
                edges = np.searchsorted(pairs >> BUCKET_BITS, np.arange(len(offsets)))
                for a, b in zip(edges[:-1], edges[1:]):
                    shares = (times[a:b] / times[a:b].sum()).astype(np.float32)
                    found.append(((pairs[a:b] & ((1 << BUCKET_BITS) - 1)).astype(np.uint16).tobytes(), shares.tobytes()))
            buckets, shares = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())], names=["key", "label", "buckets", "shares"]
            )

    sample = docs.join(marked, F.col(key) == F.col("__key")).select(F.col(key).cast("string"), text, "__label")
    found = sample.mapInArrow(count, "key string, label int, buckets binary, shares binary").toPandas()
    found = found.sort_values(["key", "label", "buckets"], ignore_index=True)
    features = [(np.frombuffer(b, np.uint16).astype(np.int64), np.frombuffer(s, np.float32)) for b, s in zip(found["buckets"], found["shares"])]
    return fit(features, found["label"].to_numpy(np.int64))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and `score`, the probability that the whole text is of good quality, for
    every row. A null text counts as empty. Repeated rows give repeated results."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, score double")
