"""Perplexity of documents under a hierarchical Pitman-Yor language model.

Words sit in restaurants. There is one for each context, the word before, told apart by 16
bits of its hash, so that rare words may share one; all of these share one parent, the
restaurant of words without context. New words are spelled: byte restaurants for the last
two bytes share parents for the last byte, and these a common root. In each restaurant the customers of a dish sit at tables,
and every table sends a customer to the parent. Gibbs sampling draws the number of
tables of every dish again and again, given all others; predictive probabilities are
averaged over the samples.

Words are dealt to buckets by hash, with all their occurrences. A bucket samples its dishes
given the tables' totals of all buckets, which are summed after every sweep; there is one
total for each of at most 65,536 contexts. What is drawn for a word in a context depends on
their hashes, so the number of buckets has no influence on the scores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanfit.llm.scratch import stored
from cleanfit.llm.words import FOLDED_CODES, mix, running_hash, text_slices, word_spans

#: Discount and strength of restaurants with and without word context, and of bytes.
CONTEXT = (0.8, 50.0)
WORDS = (0.7, 10.0)
BYTES = (0.5, 1.0)
BURN_IN, SAMPLES = 1, 2
BUCKET_TOKENS = 2_000_000
FLUSH_TOKENS, FLUSH_ROWS = 600_000, 1 << 15
_EXACT = 48
_WORD_END = 256
_CONTEXTS = 1 << 16
#: What a bucket adds to a document: known tokens, logarithms of counts, and of probabilities.
_SUMS = np.dtype([("known", "<u4"), ("base", "<f8"), ("score", "<f4")])


@lru_cache(maxsize=4)
def _stirling(discount: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: ways to seat n customers at t tables."""
    table = np.full((_EXACT + 1, _EXACT + 1), -np.inf)
    table[0, 0] = 0.0
    for n in range(_EXACT):
        t = np.arange(1, n + 2)
        with np.errstate(divide="ignore"):
            table[n + 1, t] = np.logaddexp(table[n, t - 1], table[n, t] + np.log(np.maximum(n - discount * t, 0)))
    return table


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float, random: np.random.Generator | np.ndarray) -> np.ndarray:
    """Draw each dish's number of tables, given its customers and `weight`, the pull of a
    new table: (strength + discount * all tables) times the parent's probability.

    `random` is a generator, or a number from 0 to 1 for each dish. Up to 48 customers the
    conditional distribution is exact. Later customers are seated in growing groups, which
    get the tables to be expected of them, rounded up or down at random.
    """
    if isinstance(random, np.random.Generator):
        random = random.random(len(customers))
    tables = np.minimum(customers, 1).astype(np.int64)
    first = np.minimum(customers, _EXACT)
    order = np.argsort(first, kind="stable")
    edges = np.searchsorted(first[order], np.arange(2, _EXACT + 2))
    logs = _stirling(discount)
    for n, (a, b) in enumerate(zip(edges[:-1], edges[1:]), start=2):
        for part in np.array_split(order[a:b], 1 + (b - a) * n // 2_000_000):
            t = np.arange(1, n + 1)
            mass = logs[n, 1 : n + 1] + t * np.log(weight[part, None])
            mass = np.cumsum(np.exp(mass - mass.max(1, keepdims=True)), axis=1)
            tables[part] = 1 + (mass < random[part, None] * mass[:, -1:]).sum(1)
    seated = _EXACT
    more = np.flatnonzero(customers > seated)
    while len(more):
        group = np.minimum(customers[more], seated + seated // 4) - seated
        chance = weight[more] / (weight[more] + seated + group / 2 - discount * tables[more])
        random = (random + 0.6180339887) % 1
        tables[more] += np.floor(group * np.clip(chance, 0, 1) + random[more]).astype(np.int64)
        seated += seated // 4
        more = more[customers[more] > seated]
    return tables


def spelling_model(counts: np.ndarray, seed: int = 3) -> np.ndarray:
    """Log10 probability of each byte, or the word's end, after each two bytes.

    `counts` holds how often each (context, symbol) occurs, context being 256 * a + b.
    """
    random = np.random.default_rng(seed)
    discount, strength = BYTES
    seen = np.flatnonzero(counts.sum(1))
    dishes, last = counts[seen], seen & 255
    shared = np.full((256, 257), 1 / 257)
    total = np.zeros((len(seen), 257))
    top = np.full(257, 1 / 257)
    for sweep in range(BURN_IN + SAMPLES):
        pull = strength + discount * (dishes > 0).sum(1, keepdims=True) if not sweep else strength + discount * tables.sum(1, keepdims=True)
        tables = draw_tables(dishes.ravel(), (pull * shared[last]).ravel(), discount, random).reshape(dishes.shape)
        parent = np.zeros((256, 257), np.int64)
        np.add.at(parent, last, tables)
        pull = strength + discount * np.maximum(1, (parent > 0).sum(1, keepdims=True))
        upper = draw_tables(parent.ravel(), (pull * top).ravel(), discount, random).reshape(parent.shape)
        root = upper.sum(0)
        top = _predictive(root, np.minimum(root, 1), discount, strength, np.full(257, 1 / 257))
        shared = _predictive(parent, upper, discount, strength, top)
        if sweep >= BURN_IN:
            total += _predictive(dishes, tables, discount, strength, shared[last]) / SAMPLES
    model = np.tile(np.log10(shared), (256, 1)).astype(np.float32)
    model[seen] = np.log10(total)
    return model


def _predictive(customers, tables, discount, strength, parent):
    """Probability of each dish in restaurants given by rows."""
    everyone = customers.sum(-1, keepdims=True) + strength
    return (customers - discount * tables + (strength + discount * tables.sum(-1, keepdims=True)) * parent) / everyone


@dataclass
class Tokens:
    """Words of some rows with an end after each row: hash, context, row and spelling."""

    word: np.ndarray
    context: np.ndarray
    row: np.ndarray
    spelling: np.ndarray


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)


def _symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two-byte context of each byte and of each word's end; zeros stand before a word."""
    low = _lower(data)
    one, two = np.zeros_like(low), np.zeros_like(low)
    one[1:], two[2:] = low[:-1], low[:-2]
    one[starts] = two[starts] = 0
    second = starts[ends - starts > 1] + 1
    two[second] = 0
    final = low[ends - 1] + 256 * np.where(ends - starts > 1, low[np.maximum(ends - 2, 0)], 0)
    return 256 * two + one, final


def tokenise(data: np.ndarray, offsets: np.ndarray, spelling: np.ndarray | None) -> Tokens:
    starts, ends, rows = word_spans(data, offsets)
    sums, down = running_hash(data, FOLDED_CODES)
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    inside, final = _symbols(data, starts, ends)
    number = len(offsets) - 1
    place = np.arange(len(starts)) + np.repeat(np.arange(number), np.diff(rows))
    stops = rows[1:] + np.arange(number)
    total = len(starts) + number
    word, context, spelled = np.zeros(total, np.uint64), np.zeros(total, np.int64), np.zeros(total, np.float32)
    word[place], context[place] = hashes, 1 + (hashes % np.uint64(_CONTEXTS - 1)).astype(np.int64)
    context = np.concatenate([np.zeros(min(1, total), np.int64), context[:-1]])
    context[(stops + 1)[:-1]] = 0
    if spelling is not None:
        steps = np.concatenate([[0.0], np.cumsum(spelling[inside, _lower(data)], dtype=np.float64)])
        spelled[place] = steps[ends] - steps[starts] + spelling[final, _WORD_END]
        spelled[stops] = spelling[0, _WORD_END]
    return Tokens(word, context, np.repeat(np.arange(number), np.diff(rows) + 1), spelled)


def _count_symbols(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """How often each byte follows each two bytes, and how often each context occurs.
    Both tables have a fixed greatest size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        contexts = np.zeros(_CONTEXTS, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                starts, ends, _ = word_spans(data, offsets)
                inside, final = _symbols(data, starts, ends)
                within = np.zeros(len(data) + 1, np.int8)
                within[starts] += 1
                within[ends] -= 1
                within = np.cumsum(within[:-1]).astype(bool)
                keys = np.concatenate([(257 * inside + _lower(data))[within], 257 * final + _WORD_END, np.full(len(offsets) - 1, _WORD_END)])
                found, more = np.unique(keys, return_counts=True)
                symbols, which = np.unique(np.concatenate([symbols, found]), return_inverse=True)
                times = np.bincount(which, np.concatenate([times, more])).astype(np.int64)
                contexts += np.bincount(tokenise(data, offsets, None).context, minlength=_CONTEXTS)
        seen = np.flatnonzero(contexts)
        for kind, (at, n) in enumerate(((symbols, times), (seen, contexts[seen]))):
            yield pa.RecordBatch.from_pydict({"kind": np.full(len(at), kind, np.int32), "at": at, "n": n})

    found = docs.select(text).mapInArrow(run, "kind int, at long, n long").groupBy("kind", "at").agg(F.sum("n").alias("n")).toPandas()
    out = []
    for kind, size in enumerate((_CONTEXTS * 257, _CONTEXTS)):
        part = found[found["kind"] == kind]
        out.append(np.zeros(size, np.int64))
        out[-1][part["at"].to_numpy(np.int64)] = part["n"].to_numpy(np.int64)
    return out[0].reshape(_CONTEXTS, 257), out[1]


_PACKED = "bucket int, flush string, keys binary, words binary, spelling binary, times binary, context binary, row binary"


def _pack(docs: DataFrame, key: str, text: str, learn: Column, spelling: np.ndarray, buckets: int) -> DataFrame:
    """All tokens by bucket: a row for each bucket and some thousand documents.

    Tokens are ordered by word, so a word's hash and spelling are stored once. The highest
    bit of `row` marks documents to learn from. The first bucket's row holds the keys and numbers of tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spelling)

    def packed(parts: list[tuple[Tokens, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        word, context, spelled = (np.concatenate([getattr(t, f) for t, _, _ in parts]) for f in ("word", "context", "spelling"))
        before = np.cumsum([0, *(len(k) for _, k, _ in parts)])
        row = np.concatenate([t.row + n for (t, _, _), n in zip(parts, before)])
        marked = row | (np.concatenate([learned for _, _, learned in parts])[row].astype(np.int64) << 15)
        bucket = word % np.uint64(buckets)
        order = np.lexsort((word, bucket)) if buckets > 1 else np.argsort(word)
        word, bucket = word[order], bucket[order]
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        times = np.diff(np.append(first, len(word)))
        edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        groups = np.searchsorted(first, edges)
        context, marked = context[order].astype(np.uint16), marked[order].astype(np.uint16)
        columns = (word[first], spelled[order][first], times.astype(np.uint32))
        keys = np.concatenate([k for _, k, _ in parts])
        name, keys = uuid.uuid4().hex, np.concatenate([keys, np.bincount(row, minlength=len(keys))]).tobytes()
        rows = []
        for b in range(buckets):
            if b == 0 or edges[b + 1] > edges[b]:
                one = [c[groups[b] : groups[b + 1]].tobytes() for c in columns]
                two = [c[edges[b] : edges[b + 1]].tobytes() for c in (context, marked)]
                rows.append([b, name, keys if b == 0 else None, *one, *two])
        kinds = [pa.int32(), pa.string(), *[pa.binary()] * 6]
        names = [part.split()[0] for part in _PACKED.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, tokens, rows = [], 0, 0
        for batch in batches:
            keys = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            learned = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for at, data, offsets in text_slices(batch.column(1), rows=FLUSH_ROWS // 4):
                size = len(offsets) - 1
                if parts and (tokens > FLUSH_TOKENS or rows + size > FLUSH_ROWS):
                    yield packed(parts)
                    parts, tokens, rows = [], 0, 0
                parts.append((tokenise(data, offsets, shared.value), keys[at : at + size], learned[at : at + size]))
                tokens += len(parts[-1][0].word)
                rows += size
        if parts:
            yield packed(parts)

    rows = docs.select(F.col(key).cast("long"), text, F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInArrow(run, _PACKED)


class Bucket:
    """All occurrences of a bucket's words, and the seating of those to learn from."""

    def __init__(self, row: dict):
        self.segments = []
        for name, keys, *columns in zip(*(row[c] for c in ("flush", "keys", "words", "spelling", "times", "context", "row"))):
            kinds = (np.uint64, np.float32, np.uint32, np.uint16, np.uint16)
            self.segments.append((name, keys, *(np.frombuffer(c, k) for c, k in zip(columns, kinds))))
        self.words, first = np.unique(np.concatenate([s[2] for s in self.segments]), return_index=True)
        self.base = 10.0 ** np.maximum(np.concatenate([s[3] for s in self.segments])[first].astype(float), -300)
        keys, counts = [], []
        for segment in self.segments:
            pair = self.pairs(segment)[segment[6] >> 15 == 1]
            found, times = np.unique(pair, return_counts=True)
            keys.append(found)
            counts.append(times)
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
        self.keys = keys[first]
        self.counts = np.add.reduceat(counts, first) if len(first) else counts
        self.word, self.context = self.keys >> 16, self.keys & (_CONTEXTS - 1)
        self.seen = np.bincount(self.word, self.counts, len(self.words)).astype(np.int64)

    def pairs(self, segment) -> np.ndarray:
        """Word and context of each occurrence, as one number."""
        return np.repeat(np.searchsorted(self.words, segment[2]), segment[4]) << 16 | segment[5]

    def sweeps(self, totals: list[np.ndarray], customers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each sweep the tables of each word in its contexts, and for each word its
        customers and tables in the parent.

        `totals` holds what all buckets gave in earlier sweeps: tables by context, and last
        the parent's tables. One more sweep is made than there are totals.
        """
        everyone = customers.sum()
        parent = np.maximum(self.seen, 0.1) / max(1, everyone)
        pairs = self.words[self.word] + np.uint64(3) * mix(self.context.astype(np.uint64))
        for sweep in range(len(totals) + 1):
            # Before the first sweep, half of the customers are taken to have opened tables.
            known = totals[sweep - 1] if sweep else np.append(customers // 2, everyone // 8)
            pull = CONTEXT[1] + CONTEXT[0] * known[self.context]
            tables = draw_tables(self.counts, pull * parent[self.word], CONTEXT[0], _chances(pairs, sweep))
            sent = np.bincount(self.word, tables, len(self.words)).astype(np.int64)
            new = WORDS[1] + WORDS[0] * known[-1]
            upper = draw_tables(sent, new * self.base, WORDS[0], _chances(self.words, sweep))
            parent = (sent - WORDS[0] * upper + new * self.base) / (known[:-1].sum() + WORDS[1])
            yield tables, sent, upper


def _chances(hashes: np.ndarray, sweep: int) -> np.ndarray:
    """A number from 0 to 1 for each hash, another one in every sweep."""
    return (mix(hashes + np.uint64(2 * sweep + 1) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) / 2.0**53


def score_documents(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text under a model of the documents for which `learn` is true.

    Tokens are the words, A-Z as a-z, and one end for each document; a null text has the
    end alone. Returns the key (an integer), `n_tokens`, `n_known` (tokens seen in
    learning), `train_tokens`, `base_score` (log10 probability by word counts plus one)
    and `score` (log10 probability by the model). The perplexity is
    10 ** (-score / n_tokens). Repeated rows give repeated results. If nothing is learned
    from, the score comes from spelling with equal bytes. Other columns are not read.
    """
    symbols, customers = _count_symbols(docs.where(learn), text)
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = 1 + int(chars // 6 // BUCKET_TOKENS)
    packed = _pack(docs, key, text, learn, spelling_model(symbols), buckets)
    names = [part.split()[0] for part in _PACKED.split(", ")][1:]

    def gather(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table["bucket"][:1]} | {n: pa.array([table[n].to_pylist()], pa.list_(table.schema.field(n).type)) for n in names})

    lists = ", ".join(f"{n} array<{'string' if n == 'flush' else 'binary'}>" for n in names)
    gathered = stored(packed.groupBy("bucket").applyInArrow(gather, f"bucket int, {lists}"), "word-buckets")
    contexts = docs.sparkSession.sparkContext.broadcast(customers)

    seated, vocabulary, train_tokens = [], 0, int(customers.sum())
    for _ in range(BURN_IN + SAMPLES):

        def totals(batches: Iterator[pa.RecordBatch], before: tuple = tuple(seated)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield _bucket_totals(batch.slice(i, 1).to_pylist()[0], contexts.value, list(before))

        rows = gathered.mapInArrow(totals, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        found = np.zeros(_CONTEXTS + 2, np.int64)
        found[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
        vocabulary = int(found[-1])
        seated.append(found[:-1])
    tables_of = docs.sparkSession.sparkContext.broadcast(seated)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _bucket_scores(batch.slice(i, 1).to_pylist()[0], contexts.value, tables_of.value)

    def combine(table: pa.Table) -> pa.Table:
        keys, count = next(np.frombuffer(k, np.int64) for k in table["keys"].to_pylist() if k is not None).reshape(2, -1)
        sums = np.zeros((3, len(keys)))
        for at, values in zip(table["row"].to_pylist(), table["sums"].to_pylist()):
            part = np.frombuffer(values, _SUMS)
            sums[:, np.frombuffer(at, np.uint16)] += [part["known"], part["base"], part["score"]]
        base = sums[1] - count * np.log10(train_tokens + vocabulary + 1)
        return pa.table({
            key: pa.array(keys, mask=keys == np.iinfo(np.int64).min), "n_tokens": count, "n_known": sums[0].round().astype(np.int64),
            "train_tokens": np.full(len(keys), train_tokens), "base_score": base, "score": sums[2],
        })

    parts = gathered.mapInArrow(scores, "flush string, keys binary, row binary, sums binary")
    schema = f"`{key}` long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return parts.groupBy("flush").applyInArrow(combine, schema)


def _bucket_totals(row: dict, customers: np.ndarray, before: list[np.ndarray]) -> pa.RecordBatch:
    """This bucket's tables by context after the next sweep, those of the parent, and the
    number of words seen in learning."""
    bucket = Bucket(row)
    *_, (tables, _, upper) = bucket.sweeps(before, customers)
    count = np.bincount(bucket.context, tables, _CONTEXTS).astype(np.int64)
    at = np.flatnonzero(count)
    keys = np.concatenate([at, [_CONTEXTS, _CONTEXTS + 1]])
    return pa.RecordBatch.from_pydict({"at": keys, "n": np.concatenate([count[at], [upper.sum(), (bucket.seen > 0).sum()]])})


def _bucket_scores(row: dict, customers: np.ndarray, seated: list[np.ndarray]) -> pa.RecordBatch:
    """For every group of documents, sums over this bucket's tokens for each document."""
    bucket = Bucket(row)
    parents, seats = [], []
    for total, (tables, sent, upper) in list(zip(seated, bucket.sweeps(seated[:-1], customers)))[BURN_IN:]:
        new = WORDS[1] + WORDS[0] * total[-1]
        parents.append((sent - WORDS[0] * upper + new * bucket.base) / (total[:-1].sum() + WORDS[1]))
        seats.append(bucket.counts - CONTEXT[0] * tables)
    rest = [(CONTEXT[1] + CONTEXT[0] * total[:-1]) / (customers + CONTEXT[1]) for total in seated[BURN_IN:]]
    out = []
    for segment in bucket.segments:
        pair, row = bucket.pairs(segment), segment[6] & np.uint16(FLUSH_ROWS - 1)
        word, context = pair >> 16, pair & (_CONTEXTS - 1)
        at = np.minimum(np.searchsorted(bucket.keys, pair), max(0, len(bucket.keys) - 1))
        met = bucket.keys[at] == pair if len(bucket.keys) else np.zeros(len(pair), bool)
        chance = np.zeros(len(pair))
        for share, parent, seat in zip(rest, parents, seats):
            chance += share[context] * parent[word]
            chance[met] += seat[at[met]] / (customers[context[met]] + CONTEXT[1])
        seen = bucket.seen[word]
        rows = np.flatnonzero(np.bincount(row, minlength=FLUSH_ROWS))
        sums = np.zeros(len(rows), _SUMS)
        values = {"known": seen > 0, "base": np.log10(seen + 1.0), "score": np.log10(np.maximum(chance / len(parents), 1e-300))}
        for name, value in values.items():
            sums[name] = np.bincount(row, value, FLUSH_ROWS)[rows]
        out.append((segment[0], segment[1], rows.astype(np.uint16).tobytes(), sums.tobytes()))
    kinds = [pa.string(), *[pa.binary()] * 3]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["flush", "keys", "row", "sums"])
