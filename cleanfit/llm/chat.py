"""Roles and turns recovered from plain transcripts.

A hidden Markov model reads a transcript line by line. Its states are a role's first
line and a role's further lines. It sees each line as a few features: the kind of
speaker marker at its start, and its length, ending and shape. Viterbi's algorithm gives
the most probable states, from which turns are cut and rendered in one form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: What speakers are called at the start of a line.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "you", "q", "question", "customer", "me"),
    "assistant": ("assistant", "ai", "bot", "a", "answer", "agent", "model"),
}
_MARKER = re.compile(r"^\s*(?:[#>*\[(<|-]+\s*)?([A-Za-z]{1,12})\s*(?:[\])>|*]+\s*:?|:\s*\**|-\s)\s*", re.ASCII)
_KINDS = {name: role for role, names in MARKERS.items() for name in names}
_NUMBER_OF_MARKS = len(ROLES) + 2
FEATURES = (_NUMBER_OF_MARKS, 5, 4, 2)
START, SEPARATOR, END = "<|im_start|>", "\n", "<|im_end|>"


def split_marker(line: str) -> tuple[int, str]:
    """The marker's kind (a role's number, another name, or none) and the rest of the line."""
    found = _MARKER.match(line)
    if not found:
        return len(ROLES) + 1, line
    role = _KINDS.get(found[1].lower())
    return (ROLES.index(role), line[found.end() :]) if role else (len(ROLES), line)


def line_features(line: str) -> tuple[int, ...]:
    mark, rest = split_marker(line)
    text = rest.strip()
    length = min(4, len(text).bit_length() // 2)
    ending = 0 if not text else 1 if text[-1] == "?" else 2 if text[-1] in ".!" else 3
    return mark, length, ending, int(text[:1] in ("-", "*", "`", "|"))


@dataclass
class RoleModel:
    """Log probabilities of states: 2 * role for a first line, 2 * role + 1 for a further one."""

    start: np.ndarray
    moves: np.ndarray
    features: list[np.ndarray]

    def states(self, lines: list[str]) -> np.ndarray:
        """The most probable states of a transcript's lines."""
        seen = np.array([line_features(x) for x in lines])
        given = sum(table[:, seen[:, i]] for i, table in enumerate(self.features)).T
        best, back = self.start + given[0], np.zeros(given.shape, np.int64)
        for i in range(1, len(lines)):
            ways = best[:, None] + self.moves
            back[i] = ways.argmax(0)
            best = ways.max(0) + given[i]
        path = [int(best.argmax())]
        for i in range(len(lines) - 1, 0, -1):
            path.append(int(back[i][path[-1]]))
        return np.array(path[::-1])


def train(turns: DataFrame, conversation: str = "conv_id", role: str = "role", text: str = "text", turn: str = "turn") -> RoleModel:
    """Count states, moves and features over labelled turns, in Spark.

    `text` holds each turn as transcripts show it, marker included. Turns whose role is
    unknown or null are not learned from. Only counts reach the driver: there is one for
    each pair of roles, and one for each feature and state.
    """
    known = turns.where(F.col(role).isin(*ROLES))
    follows = known.select(F.col(conversation).alias("c"), F.col(turn).cast("long").alias("t"), F.col(role).alias("r"))
    later = follows.select("c", (F.col("t") - 1).alias("t"), F.col("r").alias("next")).distinct()
    moves = follows.distinct().join(later, ["c", "t"], "left").groupBy("r", "next").count().collect()
    starts = follows.where("t = 0").groupBy("r").count().collect()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, int, int], int] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for i, line in enumerate((value or "").split("\n")):
                    state = 2 * ROLES.index(name) + (i > 0)
                    for feature, seen in enumerate(line_features(line)):
                        key = (state, feature, seen)
                        counts[key] = counts.get(key, 0) + 1
        if counts:
            columns = [pa.array(x, pa.int32()) for x in zip(*counts)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], names=["state", "feature", "seen", "n"])

    found = known.select(role, text).mapInArrow(run, "state int, feature int, seen int, n long")
    seen = found.groupBy("state", "feature", "seen").agg(F.sum("n").alias("n")).collect()

    size = 2 * len(ROLES)
    tables = [np.full((size, n), 0.5) for n in FEATURES]
    for row in seen:
        tables[row["feature"]][row["state"], row["seen"]] += row["n"]
    lines = tables[0].sum(1)
    change = np.full((len(ROLES), len(ROLES)), 0.5)
    for row in moves:
        if row["next"] is not None:
            change[ROLES.index(row["r"]), ROLES.index(row["next"])] += row["count"]
    change /= change.sum(1, keepdims=True)
    table = np.full((size, size), 1e-9)
    for i in range(len(ROLES)):
        more = lines[2 * i + 1] / (lines[2 * i] + lines[2 * i + 1])
        for state in (2 * i, 2 * i + 1):
            table[state, 2 * i + 1] = more
            table[state, ::2] = (1 - more) * change[i]
    start = np.full(size, 1e-9)
    start[::2] = 0.5
    for row in starts:
        start[2 * ROLES.index(row["r"])] += row["count"]
    return RoleModel(np.log(start / start.sum()), np.log(table), [np.log(t / t.sum(1, keepdims=True)) for t in tables])


def parse(transcript: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """The (role, text) turns of a transcript, without speaker markers."""
    if not transcript or not transcript.strip():
        return []
    lines = transcript.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for state, line in zip(model.states(lines), lines):
        role = ROLES[state // 2]
        if state % 2 == 0 or not turns:
            mark, rest = split_marker(line)
            turns.append((role, [rest if mark < len(ROLES) else line]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(text).strip()) for role, text in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in the canonical form. Its control strings inside a turn are taken apart,
    so that a text can't open or close turns."""
    safe = [(role, text.replace("<|", "< |")) for role, text in turns]
    return "".join(f"{START}{role}{SEPARATOR}{text}{END}\n" for role, text in safe)


def format_transcripts(transcripts: DataFrame, model: RoleModel, keys: list[str], text: str = "transcript") -> DataFrame:
    """Parse and render every transcript: the key columns, `roles`, `texts` and `chat`.

    A null or blank transcript has no turns and an empty `chat`. Repeated rows give
    repeated results. Other columns are not read.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    kinds = ", ".join(f"`{k}` {transcripts.schema[k].dataType.simpleString()}" for k in keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse(x, shared.value) for x in batch.column(len(keys)).to_pylist()]
            columns = [
                pa.array([[role for role, _ in t] for t in turns], pa.list_(pa.string())),
                pa.array([[text for _, text in t] for t in turns], pa.list_(pa.string())),
                pa.array([render(t) for t in turns], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], *columns], names=[*keys, "roles", "texts", "chat"])

    return transcripts.select(*keys, text).mapInArrow(run, f"{kinds}, roles array<string>, texts array<string>, chat string")
