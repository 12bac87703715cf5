"""Licence notices in documents, also wrapped over lines or several in one paragraph.

A paragraph is a run of lines with words. Each stretch of it that holds enough of a
notice's word pairs, within twice the notice's length, is classified: a logistic
regression over hashed word unigrams and bigrams gives it a probability for every licence
family and for none of them. The regression is trained on the notices below, cut and set
in other text at random, and on lines of the corpus; its probabilities are calibrated on
examples kept back. Of stretches that overlap, the one nearest to its notice counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfit.llm.words import hashed_words, mix, text_slices, word_spans

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
#: Usual notices of each licence family, by SPDX identifier.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 3 of the License, or any later version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 2 of the License, or any later version.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    ),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL-3.0": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0-1.0": (
        "Dedicated to the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License.",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this "
        "file except in compliance with the License.",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
        "available at https://www.eclipse.org/legal/epl-2.0.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "CC-BY-3.0": (
        "Licensed under CC BY 3.0.",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD_CONDITIONS,
    ),
    "Apache-1.1": (
        "Licensed under the Apache License, Version 1.1.",
        "The Apache Software License, Version 1.1.",
        f"{_BSD_CONDITIONS} 3. The end-user documentation included with the redistribution, if any, must include the following "
        "acknowledgment: This product includes software developed by the Apache Software Foundation.",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
}
UNKNOWN = "none"
FEATURES = 1 << 15
#: Least share of a notice's word pairs that must be in a stretch of text.
MIN_CONTAINMENT = 0.6
#: Most words of its lines that are given before and after a notice.
AROUND = 50
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def line_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of every line, without punctuation; the lines' first words, their byte
    offsets and their rows."""
    edges = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    edges = edges if len(edges) > 1 else np.zeros(2, np.int64)
    words, first = hashed_words(np.where(_PUNCTUATION[data], np.uint8(32), data), edges)
    return words, first, edges, np.searchsorted(offsets, edges[:-1], side="right") - 1


def paragraphs(first: np.ndarray, row: np.ndarray) -> np.ndarray:
    """First word of every paragraph, with the total at the end, from those of the lines.
    A line without words, such as an empty one within a comment, ends a paragraph."""
    filled = np.diff(first) > 0
    begins = filled.copy()
    begins[1:] &= ~filled[:-1] | (row[1:] != row[:-1])
    return np.append(first[:-1][begins], first[-1])


def word_pairs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each word with the next in its paragraph; 0 for the last."""
    pairs = np.zeros(len(words), np.uint64)
    pairs[:-1] = mix(words[:-1] * np.uint64(3) + words[1:])
    ends = first[1:][np.diff(first) > 0] - 1
    pairs[ends] = 0
    return pairs


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows of `values` over each paragraph's words."""
    total = np.zeros((len(first) - 1, values.shape[1]), values.dtype)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        total[filled] = np.add.reduceat(values, first[filled])
    return total


@dataclass
class LicenceModel:
    """Weights of each feature for each family, the last column being `none`."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def __post_init__(self):
        self.families = list(NOTICES)
        self.notices = []
        for family, texts in NOTICES.items():
            for text in texts:
                _, data, offsets = next(text_slices(pa.array([text])))
                words, first, *_ = line_words(data, offsets)
                self.notices.append((self.families.index(family), np.unique(word_pairs(words, first)[:-1])))

    def scores(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Logarithmic odds of each paragraph's families."""
        pairs = word_pairs(words, first)
        use = self.weights[words >> np.uint64(49)] + np.where((pairs > 0)[:, None], self.weights[pairs >> np.uint64(49)], 0)
        return _sums(use, first) / np.sqrt(np.maximum(1, np.diff(first)))[:, None] + self.bias

    def containment(self, pairs: np.ndarray, family: int) -> float:
        """The largest share of a notice's word pairs found among `pairs`."""
        return max(float(np.isin(notice, pairs).mean()) for own, notice in self.notices if own == family)

    def stretches(self, pairs: np.ndarray, first: np.ndarray) -> list[tuple[float, int, int, int, int]]:
        """(containment, notice's size, first word, end, family) of all stretches that may be a notice."""
        hits = np.flatnonzero(np.isin(pairs, np.concatenate([notice for _, notice in self.notices])))
        ends = first[np.searchsorted(first, hits, side="right")]
        out = []
        for family, notice in self.notices:
            own = np.isin(pairs[hits], notice)
            at = hits[own]
            until = np.searchsorted(at, np.minimum(at + 2 * len(notice), ends[own]))
            for i in np.flatnonzero(until - np.arange(len(at)) >= MIN_CONTAINMENT * len(notice) - 1e-9):
                kinds, new = np.unique(pairs[at[i : until[i]]], return_index=True)
                if len(kinds) / len(notice) >= MIN_CONTAINMENT:
                    out.append((len(kinds) / len(notice), len(notice), int(at[i]), int(at[i + new.max()]) + 2, family))
        return out

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, str, float, float]]:
        """(row, place, start, end, family, probability, containment) of each notice."""
        words, first, edges, row = line_words(data, offsets)
        if not len(words):
            return []
        begins = paragraphs(first, row)
        found = self.stretches(word_pairs(words, begins), begins)
        if not found:
            return []
        sizes = np.cumsum([0, *(end - start for _, _, start, end, _ in found)])
        chance = softmax(self.scores(np.concatenate([words[start:end] for _, _, start, end, _ in found]), sizes) / self.temperature)
        taken, out = np.zeros(len(words), bool), []
        starts, ends, _ = word_spans(np.where(_PUNCTUATION[data], np.uint8(32), data), edges)
        # Families that word their notices alike are told apart by the notices.
        for i in sorted(range(len(found)), key=lambda i: (-found[i][0], -found[i][1], found[i][3] - found[i][2], found[i][2])):
            shared, _, start, end, family = found[i]
            best = chance[i].argmax()
            if best == len(self.families) or chance[i, family] < 0.1 * chance[i, best] or taken[start:end].any():
                continue
            taken[start:end] = True
            top, bottom = np.searchsorted(first, [start, end - 1], side="right") - 1
            left = edges[top] if start - AROUND <= first[top] else starts[start - AROUND]
            right = edges[bottom + 1] if end + AROUND >= first[bottom + 1] else ends[end + AROUND]
            place = top - np.searchsorted(row, row[top])
            out.append((int(row[top]), int(place), int(left), int(right), self.families[family], float(chance[i, family]), shared))
        return sorted(out)


def softmax(scores: np.ndarray) -> np.ndarray:
    power = np.exp(scores - scores.max(1, keepdims=True))
    return power / power.sum(1, keepdims=True)


def _examples(others: list[str], random: np.random.Generator, each: int) -> tuple[list[str], np.ndarray]:
    """Paragraphs with a notice, often amid other words, a long one often cut; and those without."""
    texts, labels = [], []
    for label, notices in enumerate(NOTICES.values()):
        for _ in range(each):
            notice = notices[random.integers(len(notices))].split()
            size = len(notice) if len(notice) < 16 else int(len(notice) * random.uniform(0.7, 1))
            start = random.integers(len(notice) - size + 1)
            around = others[random.integers(len(others))].split()[: random.integers(0, 20)] if others else []
            cut = random.integers(len(around) + 1)
            texts.append(" ".join([*around[:cut], *notice[start : start + size], *around[cut:]]))
            labels.append(label)
    return texts + others, np.array(labels + [len(NOTICES)] * len(others))


def fit(others: list[str], each: int = 60, steps: int = 150, seed: int = 5) -> LicenceModel:
    """Train on notices and on `others`, paragraphs of the corpus.

    A paragraph that holds most of a notice is no example of its absence and is left out.
    A fifth of the examples is kept back to set the temperature of the probabilities.
    """
    model = LicenceModel(np.zeros((FEATURES, len(NOTICES) + 1), np.float32), np.zeros(len(NOTICES) + 1, np.float32), 1.0)
    clean = []
    for text in others:
        _, data, offsets = next(text_slices(pa.array([text])))
        words, first, *_ = line_words(data, offsets)
        pairs = word_pairs(words, first)
        if len(words) and max(model.containment(pairs, k) for k in range(len(NOTICES))) < MIN_CONTAINMENT / 2:
            clean.append(text.replace("\n", " "))
    random = np.random.default_rng(seed)
    texts, labels = _examples(clean, random, each)
    _, data, offsets = next(text_slices(pa.array(texts), 1 << 40))
    words, first, *_ = line_words(data, offsets)
    truth = np.eye(len(NOTICES) + 1, dtype=np.float32)[labels]
    kept = random.random(len(labels)) < 0.2
    share = np.where(kept, 0, 1 / np.maximum(1, np.bincount(labels, ~kept))[labels]).astype(np.float32)[:, None]
    row = np.repeat(np.arange(len(labels)), np.diff(first))
    pairs = word_pairs(words, first)
    real = pairs > 0
    feature = np.concatenate([words, pairs[real]]) >> np.uint64(49)
    owner = np.concatenate([row, row[real]])
    order = np.argsort(feature, kind="stable")
    starts = np.flatnonzero(np.diff(feature[order].astype(np.int64), prepend=-1))
    used, owner = feature[order][starts].astype(np.int64), owner[order]
    scale = 1 / np.sqrt(np.maximum(1, np.diff(first)))[:, None]
    square = np.full_like(model.weights, 1e-8)
    for _ in range(steps):
        wrong = (softmax(model.scores(words, first)) - truth) * share
        gradient = np.add.reduceat((wrong * scale)[owner], starts) + 1e-5 * model.weights[used]
        square[used] += gradient**2
        model.weights[used] -= 0.3 * gradient / np.sqrt(square[used])
        model.bias -= 0.1 * wrong.sum(0)
    scores = model.scores(words, first)[kept]
    loss = {t: -np.log(softmax(scores / t)[np.arange(kept.sum()), labels[kept]] + 1e-12).mean() for t in np.geomspace(0.1, 5, 30)}
    model.temperature = float(min(loss, key=loss.get))
    return model


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", paragraphs: int = 2000) -> LicenceModel:
    """Train with about `paragraphs` paragraphs of the corpus, at most 1,000 characters of
    each, as examples of other text."""
    total = max(1, docs.count())
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(3)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, paragraphs / total))
    lines = F.split(text, "\n")
    line = F.get(lines, F.pmod(F.xxhash64(F.col(key), F.lit(4)), F.size(lines)).cast("int"))
    rows = docs.where(draw & (F.length(text) > 0)).select(F.substr(line, F.lit(1), F.lit(1000)).alias("line")).collect()
    return fit(sorted(r[0] for r in rows if r[0].strip()))


def find_notices(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each licence notice: the key, `place` (number of its first line, from
    0), `licence`, `probability`, `containment` and `notice`, the lines that hold it, cut
    to 50 words before and after it.

    Null, empty and other texts without a notice give no row. Repeated rows give repeated
    results. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                found = shared.value.find(data, offsets)
                if found:
                    row, place, start, end, licence, probability, containment = zip(*found)
                    notice = [data[a:b].tobytes().decode().strip("\n") for a, b in zip(start, end)]
                    columns = [pa.array(place), pa.array(licence), pa.array(probability), pa.array(containment), pa.array(notice)]
                    keys = batch.column(0).slice(at).take(pa.array(row))
                    names = [key, "place", "licence", "probability", "containment", "notice"]
                    yield pa.RecordBatch.from_arrays([keys, *columns], names=names)

    schema = f"`{key}` {kind}, place long, licence string, probability double, containment double, notice string"
    return docs.select(key, text).mapInArrow(run, schema)
