"""BPE encoding of whole texts with reuse of repeated content, and decoding.

Texts are cut where a rolling hash of the last bytes says so, hence at the same
places in every copy of a passage. Each distinct chunk is encoded once. A cut may
fall inside a word, so the words at each join are encoded again from the joined
text, with a growing context, until the context's own tokens come out unchanged.
Inside chunks, words that a worker has met before are not encoded again.

The result equals the tokenizer's own. That needs a tokenizer that treats white
space as a boundary; `TextEncoder` tests this and otherwise encodes texts whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cleanfit.llm.words import EXACT_CODES, mix, running_hash, text_slices, word_spans

#: Text encoded at once. A worker needs some 50 times as much memory for it.
SLICE_BYTES = 1_000_000
WINDOW = 32
MEAN_CHUNK = 2048
#: Words that a worker keeps encoded; it starts afresh beyond this.
MEMO_WORDS = 1_000_000


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate flat[s : s + n] for each start s and length n."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


class WordMemo:
    """Token ids of words already encoded, found by the words' hashes."""

    def __init__(self, encode):
        self.encode = encode
        self.clear()

    def clear(self):
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray, text_of) -> tuple[np.ndarray, np.ndarray]:
        """Start and length in `flat` of the ids of each word; text_of(i) gives the
        text of the i-th word and is asked for new words only."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > MEMO_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            ids = self.encode([text_of(i) for i in first[new]])
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            starts = len(self.flat) + np.cumsum(lengths) - lengths
            self.flat = np.concatenate([self.flat, *(np.asarray(x, np.uint32) for x in ids)])
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.starts = np.insert(self.starts, at[new], starts)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            at = np.searchsorted(self.hashes, distinct)
        return self.starts[at][which], self.lengths[at][which]


class TextEncoder:
    """Encodes and decodes columns of texts with one tokenizer."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo = WordMemo(self.library_ids)
        probe = ["ab cd", "Ab  's cd.", "ab\n\ncd 12", "\tab cd "]
        parts = [self.library_ids(x.split()) for x in probe]
        self.splits_on_blanks = self.library_ids(probe) == [[i for word in p for i in word] for p in parts]
        self.pieces = None

    def library_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a slice in sequence, and each row's offsets into them."""
        if not self.splits_on_blanks:
            raw = data.tobytes()
            ids = self.library_ids([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
            flat = np.concatenate([np.zeros(0, np.uint32), *(np.asarray(x, np.uint32) for x in ids)])
            return flat, np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)

        raw = data.tobytes()
        starts, ends, rows = word_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        sums, down = running_hash(data, EXACT_CODES)

        def span_hash(a, b):
            return mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))

        joins = self.join_words(data, sums, down, starts, rows)
        # Chunk interiors: the words between joins and row ends.
        heads = np.union1d(np.concatenate([rows[:-1], joins + 1]), joins)
        heads = heads[heads < len(starts)]
        tails = np.append(heads[1:], len(starts))
        is_join = np.isin(heads, joins)
        keys = span_hash(starts[heads], ends[tails - 1])
        _, first, which = np.unique(np.where(is_join, mix(keys), keys), return_index=True, return_inverse=True)

        # Words of the distinct chunks, each chunk's ids in one run.
        words = ragged_take(np.arange(len(starts)), heads[first], (tails - heads)[first])
        word_start, word_length = self.memo.find(
            span_hash(starts[words], ends[words]), lambda i: raw[starts[words[i]] : ends[words[i]]].decode()
        )
        flat = ragged_take(self.memo.flat, word_start, word_length)
        before = np.concatenate([[0], np.cumsum(word_length)])
        edges = np.concatenate([[0], np.cumsum((tails - heads)[first])])
        chunk_start, chunk_length = before[edges[:-1]], np.diff(before[edges])

        starts_at, lengths = chunk_start[which], chunk_length[which]
        joins, places = heads[is_join], np.flatnonzero(is_join)
        row = np.searchsorted(rows, joins, side="right") - 1
        added, open_rows = self.repair(raw, starts, ends, joins, rows[row], rows[row + 1])
        sizes = np.fromiter(map(len, added), np.int64, len(added))
        starts_at[places] = len(flat) + np.cumsum(sizes) - sizes
        lengths[places] = sizes
        flat = np.concatenate([flat, *(np.asarray(x, np.uint32) for x in added)])
        ids = ragged_take(flat, starts_at, lengths)
        edges = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(heads, rows)]
        return self.encode_whole(raw, offsets, np.unique(row[open_rows]), ids, edges)

    def encode_whole(self, raw, offsets, which, ids, edges):
        """Replace the ids of the rows `which` by those of their texts encoded whole."""
        if not len(which):
            return ids, edges
        rows = [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]
        texts = [raw[offsets[i] : offsets[i + 1]].decode() for i in which]
        for i, new in zip(which, self.library_ids(texts)):
            rows[i] = np.asarray(new, np.uint32)
        return np.concatenate(rows), np.concatenate([[0], np.cumsum([len(x) for x in rows])])

    @staticmethod
    def join_words(data, sums, down, starts, rows) -> np.ndarray:
        """The word before or around each cut."""
        if len(data) <= WINDOW:
            return np.zeros(0, np.int64)
        rolling = (sums[WINDOW:] - sums[:-WINDOW]) * down[: len(sums) - WINDOW]
        cuts = np.flatnonzero((rolling >> np.uint64(40)) % np.uint64(MEAN_CHUNK) == 0) + WINDOW
        word = np.unique(np.searchsorted(starts, cuts, side="left") - 1)
        return word[word >= 0]

    def repair(self, raw, starts, ends, joins, firsts, lasts) -> tuple[list[list[int]], list[int]]:
        """Encode the word at each join again, along with the words around it.

        The new ids stand once the neighbours keep theirs; until then the context
        doubles. Returns the ids of each join, and the joins whose context reached
        the whole text without agreement.
        """
        found: list[list[int]] = [[] for _ in joins]
        left_open: list[int] = []
        width, todo = 1, np.arange(len(joins))
        while len(todo):
            at = joins[todo]
            low, high = np.maximum(at - width, firsts[todo]), np.minimum(at + width, lasts[todo] - 1)
            text = [raw[starts[a] : ends[b]].decode() for a, b in zip(low, high)]
            left = [raw[starts[a] : ends[j - 1]].decode() if a < j else "" for a, j in zip(low, at)]
            right = [raw[starts[j + 1] : ends[b]].decode() if b > j else "" for b, j in zip(high, at)]
            again = []
            for k, whole, head, tail in zip(todo, *map(self.library_ids, (text, left, right))):
                end = len(whole) - len(tail)
                if whole[: len(head)] == head and whole[end:] == tail:
                    found[k] = whole[len(head) : end]
                elif width > lasts[k] - firsts[k]:
                    left_open.append(k)
                else:
                    again.append(k)
            width, todo = 2 * width, np.array(again, np.int64)
        return found, left_open

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Text of each row of ids, special tokens included."""
        if self.tokenizer.decoder is not None:
            rows = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
            return pa.array(self.tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string())
        if self.pieces is None:
            size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
            tokens = [(self.tokenizer.id_to_token(i) or "").encode() + b" " for i in range(size)]
            lengths = np.array([len(x) for x in tokens])
            self.pieces = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths
        flat, starts, lengths = self.pieces
        text = ragged_take(flat, starts[ids], lengths[ids])
        edges = np.concatenate([[0], np.cumsum(lengths[ids])])[offsets]
        raw = text.tobytes()
        return pa.array([raw[a : max(a, b - 1)].decode() for a, b in zip(edges[:-1], edges[1:])], pa.string())


_encoders: dict[int, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    """The worker's encoder, kept from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def encode_texts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every whole text.

    Returns the key, `n_tokens`, `token_ids` (unsigned 32-bit little-endian integers
    in one binary value) and `decoded`. Null and blank texts have no tokens and decode
    to the empty string. Rows keep their number: repeated rows give repeated results.
    Other columns of `docs` are not read. No special tokens are added; their strings
    in a text are read as the tokenizer does by default.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                ids, edges = encoder.encode(data, offsets)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(edges) - 1),
                        pa.array(np.diff(edges), pa.int64()),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
                        encoder.decode(ids, edges),
                    ],
                    names=[key, "n_tokens", "token_ids", "decoded"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens long, token_ids binary, decoded string")
