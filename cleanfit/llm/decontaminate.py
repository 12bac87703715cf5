"""Test passages inside training documents, found in spite of replaced words.

Spaced seeds are fixed masks over word positions: a seed's hash covers only the
positions marked 1, so a replaced word under a 0 does no harm. Test passages are
hashed under all masks, every position of every document is looked up, and each hit
is verified by comparing the passage with the document word by word along the hit's
alignment. The masks below find every aligned stretch of 13 words with at most two
replaced words, and of 15 words with at most three.

The test passages are taken in blocks of bounded size; every block meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfit.llm.rows import filter_by_text
from cleanfit.llm.words import hash_texts, hashed_words, mix, text_slices

MASKS = ("101111", "11100101", "11001000101")
#: Shortest overlap that counts, in words, and its least share of equal words.
MIN_WORDS = 13
MIN_SHARE = 0.8
#: Characters of test passages held by each task at a time.
BLOCK_CHARS = 8_000_000
_FILTER_BITS = 22


def _seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash under `mask` at every position where the mask fits."""
    size = max(0, len(words) - len(mask) + 1)
    value = np.full(size, len(mask), np.uint64)
    for place, bit in enumerate(mask):
        if bit == "1":
            value = value * np.uint64(0x9E3779B97F4A7C15) + words[place : place + size]
    return mix(value)


def _leads_run(seeds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each seed differs from the one before it, or starts a text."""
    leads = starts.copy()
    leads[:1] = True
    leads[1:] |= seeds[1:] != seeds[:-1]
    return leads


class SeedIndex:
    """Seeds of a block of test passages, and the passages' words for verification."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.ids = [item for item, _ in items]
        self.words = hash_texts([text for _, text in items])
        self.seeds = []
        for mask in MASKS:
            hashes = [_seed_hashes(w, mask) for w in self.words]
            seeds = np.concatenate([np.zeros(0, np.uint64), *hashes])
            item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
            place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(h)) for h in hashes)])
            order = np.argsort(seeds, kind="stable")
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[seeds >> np.uint64(64 - _FILTER_BITS)] = True
            leading = order[_leads_run(seeds, place == 0)[order]]
            self.seeds.append((mask, present, *((seeds[o], item[o], place[o]) for o in (order, leading))))

    def alignments(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distinct (row, item, shift) of all seed hits; the item's word i lies at the
        row's word i + shift.

        Where one seed fills a run of places in both texts, the shifts between its first
        place in one and all in the other are all that there are. So repeated words cost
        the sum of their numbers, not the product.
        """
        found = [np.zeros((0, 3), np.int64)]
        for mask, present, every, leading in self.seeds:
            hashes = _seed_hashes(words, mask)
            at = np.flatnonzero(present[hashes >> np.uint64(64 - _FILTER_BITS)])
            row = np.searchsorted(rows, at, side="right") - 1
            at, row = (x[at + len(mask) <= rows[row + 1]] for x in (at, row))
            leads = _leads_run(hashes, np.isin(np.arange(len(hashes)), rows))[at]
            for chosen, (seeds, item, place) in ((leads, every), (~leads, leading)):
                start, its_row = at[chosen], row[chosen]
                low = np.searchsorted(seeds, hashes[start], side="left")
                count = np.searchsorted(seeds, hashes[start], side="right") - low
                hit = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
                shift = np.repeat(start - rows[its_row], count) - place[hit]
                found.append(np.unique(np.column_stack([np.repeat(its_row, count), item[hit], shift]), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, words: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
        """(row, item, start in the row, start in the item, words, equal words) of the
        longest overlap of each alignment that has one."""
        out = []
        for row, item, shift in self.alignments(words, rows):
            passage, text = self.words[item], words[rows[row] : rows[row + 1]]
            first, last = max(0, -shift), min(len(passage), len(text) - shift)
            equal = passage[first:last] == text[first + shift : last + shift]
            start, end = longest_stretch(equal, MIN_SHARE)
            if end - start >= MIN_WORDS:
                out.append((row, item, first + start + shift, first + start, end - start, int(equal[start:end].sum())))
        return out


def longest_stretch(equal: np.ndarray, share: float) -> tuple[int, int]:
    """The first longest stretch in which at least `share` of the values are true."""
    gain = np.concatenate([[0], np.cumsum(np.where(equal, 100 - round(100 * share), -round(100 * share)))])
    lowest = np.minimum.accumulate(gain)
    start = np.searchsorted(-lowest, -gain, side="left")
    end = int(np.argmax(np.arange(len(gain)) - start))
    return int(start[end]), end


def passage_blocks(tests: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, str | None]]]:
    """The test passages in blocks of about BLOCK_CHARS characters each."""
    tests = tests.select(key, text)
    total = tests.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = 1 + int(total // BLOCK_CHARS)
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64(key, text), F.lit(blocks)) == block).collect()
        yield [(row[0], row[1]) for row in rows]


def find_overlaps(
    docs: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", passage: str = "text"
) -> DataFrame:
    """All overlaps of documents with test passages.

    One row for each document, passage and alignment: the two keys, `doc_word` and
    `item_word` (where the overlap starts, from 0), `n_words` and `n_equal`. Null and
    short texts (under 13 words) overlap nothing. Repeated rows on either side give
    repeated results. Other columns are not read.
    """
    key_type, item_type = docs.schema[key].dataType, tests.schema[item].dataType
    schema = (
        f"`{key}` {key_type.simpleString()}, `{item}` {item_type.simpleString()}, "
        "doc_word long, item_word long, n_words long, n_equal long"
    )

    def scan(index: SeedIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            ids = pa.array(index.ids)
            for batch in batches:
                for row, data, offsets in text_slices(batch.column(1)):
                    hits = index.overlaps(*hashed_words(data, offsets))
                    if hits:
                        columns = [pa.array(x, pa.int64()) for x in zip(*hits)]
                        keys = batch.column(0).slice(row).take(columns[0])
                        yield pa.RecordBatch.from_arrays(
                            [keys, ids.take(columns[1]), *columns[2:]],
                            names=[key, item, "doc_word", "item_word", "n_words", "n_equal"],
                        )

        return docs.select(key, text).mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, (scan(SeedIndex(block)) for block in passage_blocks(tests, item, passage)))


def drop_contaminated(
    docs: DataFrame, tests: DataFrame, text: str = "text", item: str = "item_id", passage: str = "text"
) -> DataFrame:
    """The documents that overlap no test passage, with all their columns.

    Documents without text stay. Rows are dropped where they are read, without a shuffle.
    """

    def without(docs: DataFrame, index: SeedIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(column: pa.Array) -> np.ndarray:
            clean = np.ones(len(column), bool)
            for row, data, offsets in text_slices(column):
                clean[[row + hit[0] for hit in shared.value.overlaps(*hashed_words(data, offsets))]] = False
            return clean

        return filter_by_text(docs, text, keep)

    return reduce(without, (SeedIndex(block) for block in passage_blocks(tests, item, passage)), docs)
