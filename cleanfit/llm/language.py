"""Language of whole texts from a bidirectional gated recurrent network over bytes.

The network reads a text in windows of WINDOW bytes, forwards and backwards, and
gives every byte a probability for each language. A text's probabilities are the mean
over all its bytes. It is trained here by backpropagation through time, in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfit.llm.rows import filter_by_text
from cleanfit.llm.words import text_slices

WINDOW = 128
PAD = 256
UNDETERMINED = "und"
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode(errors="replace"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + np.float32(0.5)


@dataclass
class Direction:
    """Gated recurrent units that read in one direction. Gates are stacked in the order
    update, reset, candidate; arrays hold one column for each window."""

    inputs: np.ndarray  # 3 * units x 257
    recurrent: np.ndarray  # 3 * units x units

    def step(self, state: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        units = len(state)
        given, own = self.inputs[:, codes], self.recurrent @ state
        gates = sigmoid(given[: 2 * units] + own[: 2 * units])
        update, reset = gates[:units], gates[units:]
        candidate = np.tanh(given[2 * units :] + reset * own[2 * units :])
        return candidate + update * (state - candidate), update, reset, candidate, own[2 * units :]

    def states(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """The state after each byte; `windows` has a row for each position."""
        state = np.zeros((self.recurrent.shape[1], windows.shape[1]), np.float32)
        for codes in windows:
            state = self.step(state, codes)[0]
            yield state

    def gradients(self, windows: np.ndarray, wanted) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the inputs and recurrent weights, by backpropagation through time.

        `wanted` gets the states of all positions and returns the loss's gradient for each.
        """
        units, size = self.recurrent.shape[1], windows.shape[1]
        state, kept = np.zeros((units, size), np.float32), []
        for codes in windows:
            new, *gates = self.step(state, codes)
            kept.append((state, *gates))
            state = new
        outer = wanted([*(k[0] for k in kept[1:]), state])
        back = np.zeros((units, size), np.float32)
        recurrent = np.zeros_like(self.recurrent)
        given = np.zeros((len(windows), 3 * units, size), np.float32)
        for t in range(len(windows) - 1, -1, -1):
            before, update, reset, candidate, own = kept[t]
            back = back + outer[t]
            to_candidate = back * (1 - update) * (1 - candidate**2)
            to_update = back * (before - candidate) * update * (1 - update)
            to_reset = to_candidate * own * reset * (1 - reset)
            given[t] = np.concatenate([to_update, to_reset, to_candidate])
            through = np.concatenate([to_update, to_reset, to_candidate * reset])
            recurrent += through @ before.T
            back = back * update + self.recurrent.T @ through
        inputs = np.zeros_like(self.inputs)
        flat, codes = given.transpose(1, 0, 2).reshape(3 * units, -1), windows.reshape(-1)
        for gate in range(3 * units):
            inputs[gate] = np.bincount(codes, flat[gate], PAD + 1)
        return inputs, recurrent


@dataclass
class LanguageModel:
    labels: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # labels x (2 * units + 1), the last column being the bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Sum over the bytes of each window of every label's probability."""
        units = self.forward.recurrent.shape[1]
        ahead = [self.output[:, :units] @ h + self.output[:, -1:] for h in self.forward.states(windows)]
        total = np.zeros((len(self.labels), windows.shape[1]), np.float32)
        for state, codes, scores in zip(self.backward.states(windows[::-1]), windows[::-1], reversed(ahead)):
            total += softmax(scores + self.output[:, units:-1] @ state) * (codes != PAD)
        return total

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Label and probability of each text. Texts without a letter get `und` and 0."""
        names, scores = [], []
        labels = np.array([*self.labels, UNDETERMINED], object)
        if not self.labels:
            return np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
        for _, data, offsets in text_slices(column, 1 << 19):
            windows, row = text_windows(data, offsets)
            sums = self.probabilities(windows)
            pooled = np.stack([np.bincount(row, s, len(offsets) - 1) for s in sums])
            pooled = pooled / np.maximum(1, np.diff(offsets))
            raw = data.tobytes()
            lettered = np.array([has_letter(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], bool)
            names.append(labels[np.where(lettered, pooled.argmax(0), len(self.labels))])
            scores.append(np.where(lettered, np.clip(pooled.max(0), 0, 1), 0.0))
        return np.concatenate([np.zeros(0, object), *names]), np.concatenate([np.zeros(0), *scores])


def softmax(scores: np.ndarray) -> np.ndarray:
    power = np.exp(scores - scores.max(0))
    return power / power.sum(0)


def text_windows(data: np.ndarray, offsets: np.ndarray, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Cut each row into windows, padded at its end: positions x windows, and each window's row."""
    sizes = np.diff(offsets)
    counts = -(-sizes // width)
    row = np.repeat(np.arange(len(sizes)), counts)
    first = offsets[:-1][row] + width * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
    at = first + np.arange(width)[:, None]
    if not len(data):
        return np.zeros((width, 0), np.int64), row
    return np.where(at < offsets[1:][row], data[np.minimum(at, len(data) - 1)], PAD), row


def fit(texts: list[str], labels: list[str], units: int = 8, steps: int = 400, batch: int = 256, seed: int = 7) -> LanguageModel:
    """Train on labelled texts; every label is drawn equally often."""
    names = sorted(set(labels))
    _, data, offsets = next(text_slices(pa.array(texts, pa.string()), 1 << 40))
    width = WINDOW // 2
    windows, row = text_windows(data, offsets, width)
    target = np.array([names.index(x) for x in labels])[row]
    by_label = [np.flatnonzero(target == k) for k in range(len(names))]
    by_label = [x for x in by_label if len(x)]
    random = np.random.default_rng(seed)

    def weights(rows: int, columns: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, (rows, columns)).astype(np.float32)

    sides = [Direction(weights(3 * units, PAD + 1, 0.3), weights(3 * units, units, units**-0.5)) for _ in range(2)]
    model = LanguageModel(names, *sides, weights(len(names), 2 * units + 1, 0.1))
    values = [model.forward.inputs, model.forward.recurrent, model.backward.inputs, model.backward.recurrent, model.output]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1):
        pick = np.array([random.choice(by_label[i]) for i in random.integers(0, len(by_label), batch)])
        gradients = _gradients(model, windows[:, pick], target[pick])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for value, gradient, (mean, square) in zip(values, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return model


def _gradients(model: LanguageModel, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy of all positions."""
    units = model.forward.recurrent.shape[1]
    real = (windows != PAD) / np.float32(max(1, (windows != PAD).sum()))
    truth = np.eye(len(model.labels), dtype=np.float32)[:, target]
    behind = list(model.backward.states(windows[::-1]))[::-1]
    errors: list[np.ndarray] = []
    output = np.zeros_like(model.output)

    def ahead(states: list[np.ndarray]) -> list[np.ndarray]:
        for t, (left, right) in enumerate(zip(states, behind)):
            both = np.concatenate([left, right, np.ones((1, left.shape[1]), np.float32)])
            errors.append((softmax(model.output @ both) - truth) * real[t])
            output[:] += errors[-1] @ both.T
        return [model.output[:, :units].T @ e for e in errors]

    forward = model.forward.gradients(windows, ahead)
    backward = model.backward.gradients(
        windows[::-1], lambda _: [model.output[:, units:-1].T @ e for e in reversed(errors)]
    )
    return [*forward, *backward, output]


def train(
    docs: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text", per_label: int = 500, chars: int = 2000
) -> LanguageModel:
    """Train on a bounded sample of labelled documents: about `per_label` of each
    language, and of each a stretch of at most `chars` characters from anywhere in it.

    Rows whose label or text is null or empty are not learned from. Without any
    labelled text the model knows no language and determines none.
    """
    known = docs.where((F.col(label) != "") & (F.length(text) > 0)).select(key, label, text)
    counts = known.groupBy(label).count().collect()
    if not counts:
        nothing = Direction(np.zeros((0, PAD + 1), np.float32), np.zeros((0, 0), np.float32))
        return LanguageModel([], nothing, nothing, np.zeros((0, 1), np.float32))
    share = F.create_map(*(F.lit(x) for row in counts for x in (row[0], min(1.0, per_label / row[1]))))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64(F.col(key), F.lit(2)), F.greatest(F.length(text) - chars, F.lit(1))).cast("int") + 1
    sample = known.where(draw < share[F.col(label)]).select(key, label, F.substr(text, start, F.lit(chars)).alias("part"))
    rows = sorted(sample.collect(), key=lambda r: (r[1], str(r[0]), r[2]))
    if not rows:
        rows = known.select(key, label, F.substr(text, F.lit(1), F.lit(chars))).limit(per_label).collect()
    return fit([r[2] for r in rows], [r[1] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: the key, `lang_pred` and its probability `score`.

    A text that is null or has no letter gets `und` and 0. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(1))
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.4) -> DataFrame:
    """The documents whose language is determined with a probability of at least
    `min_score`, with all their columns. A model that knows no language keeps all."""
    if not model.labels:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(column: pa.Array) -> np.ndarray:
        names, scores = shared.value.predict(column)
        return (names != UNDETERMINED) & (scores >= min_score)

    return filter_by_text(docs, text, keep)
