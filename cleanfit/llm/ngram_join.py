"""Documents joined by the Jaccard similarity of their word n-grams, without loss.

1. Blocks. Two sets that are similar enough differ in few elements. Their elements are
   dealt by hash to more blocks than can differ, so the sets share a whole block. Sets
   that share blocks, directly or through others, form a neighbourhood.
2. Count-vector R-tree. Within a neighbourhood the elements are hashed to GROUPS groups.
   A set's group counts are a point, and the points are packed into a tree of bounding
   boxes. The summed coordinate minima of two points, or of a point and a box's upper
   corner, are never below the overlap, so whole boxes are passed over.
3. Pairs that survive the bound are verified on the sets themselves, unless they are
   connected already.

Equal sets are handled as one throughout. A neighbourhood too large for one task is
split into tiles by size and hash, and every two tiles that can hold a link meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfit.llm.components import connected_components
from cleanfit.llm.sizes import broadcast_if_small
from cleanfit.llm.words import hashed_words, mix, shingle_hashes, text_slices

GROUPS = 256
LEAF = 16
#: Keys of blocks sorted together, and sets compared together, in one task.
BUCKET_KEYS = 1_000_000
TILE_SETS = 1024
#: Keys of documents, with a number at most, that are broadcast to spare the shuffle of texts.
BROADCAST_KEYS = 4_000_000
_SET_BITS = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)


class Similarity:
    """A Jaccard threshold in hundredths, and what follows from it for set sizes."""

    def __init__(self, percent: int):
        self.percent = percent
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
        #: Sizes from bounds[k] to below bounds[k + 1] form class k; links stay within a
        #: class or go to the next.
        self.bounds = np.array(bounds)

    def size_class(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, sizes, side="right") - 1

    def least_overlap(self, a, b):
        """Elements that linked sets of these sizes share at least."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def most_differences(self, size_class: np.ndarray) -> np.ndarray:
        """Elements in only one of two linked sets, the smaller of this class, at most."""
        small = self.bounds[size_class + 1] - 1
        return (small + small * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)


def text_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes (48 bits, ascending) of each row, and the rows' offsets."""
    grams, row = shingle_hashes(*hashed_words(data, offsets), width)
    both = np.unique((row.astype(np.uint64) << _SET_BITS) | (grams >> np.uint64(16)))
    edges = np.searchsorted(both, np.arange(len(offsets), dtype=np.uint64) << _SET_BITS)
    if len(offsets) - 1 == 1 << 16:
        edges[-1] = len(both)
    return both & _LOW, edges


def set_names(grams: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for each set, equal for equal sets; and prefix sums of mixed elements."""
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams), out=sums[1:])
    return mix(sums[edges[1:]] - sums[edges[:-1]] + np.diff(edges).astype(np.uint64)).view(np.int64), sums


def block_keys(grams: np.ndarray, edges: np.ndarray, sums: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all blocks of each set, and each key's row.

    A set of class k is dealt once as a possible smaller partner and once as the larger
    partner of sets of class k - 1. A few blocks are spare, because a block may be empty
    in both sets. Two sets with more empty blocks than spare ones might share no other
    block; such sparse sets give keys for their first elements too.
    """
    sizes = np.diff(edges)
    row = np.repeat(np.arange(len(sizes)), sizes)
    keys, rows = [], []
    sparse = np.zeros(len(sizes), bool)
    for step in (0, 1):
        kind = similarity.size_class(sizes) - step
        valid = (kind >= 0) & (sizes > 0)
        needed = similarity.most_differences(np.maximum(kind, 0)) + 1
        spare = 2 + needed // 12
        # One block means that linked sets are equal, which needs no search.
        valid &= needed > 1
        blocks = np.where(valid, needed + spare, 1)
        place = ((grams >> np.uint64(16)).astype(np.int64) * blocks[row]) >> 32
        changes = (row[1:] != row[:-1]) | (place[1:] != place[:-1])
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(row)), bool), changes]))
        content = sums[np.append(first[1:], len(row))] - sums[first]
        salt = (kind << 32).astype(np.uint64)
        found = mix(content + mix(salt[row[first]] + place[first].astype(np.uint64)))
        use = valid[row[first]]
        keys.append(found[use])
        rows.append(row[first][use])
        filled = np.bincount(row[first], minlength=len(sizes))
        sparse |= valid & (blocks - filled > spare)
    # Of a sparse set's elements in hash order, the first few must meet those of any
    # linked set, since too few elements are left for the overlap.
    length = np.where(sparse, sizes + 1 - -(-similarity.percent * sizes // 100), 0)
    at = np.arange(length.sum()) + np.repeat(edges[:-1] - np.cumsum(length) + length, length)
    keys.append(mix(mix(grams[at])))
    rows.append(np.repeat(np.arange(len(sizes)), length))
    return np.concatenate(keys), np.concatenate(rows)


class CountTree:
    """An R-tree over group counts, packed by halving at the median of the widest group."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.counts, self.sizes = counts, sizes
        self.upper: list[np.ndarray] = []
        self.least_size: list[int] = []
        self.most_size: list[int] = []
        self.below: list[tuple[int, int] | np.ndarray] = []
        self._add(np.arange(len(sizes)))
        self.corners = np.array(self.upper)

    def _add(self, points: np.ndarray) -> int:
        own = self.counts[points]
        here = len(self.below)
        self.upper.append(own.max(0))
        self.least_size.append(int(self.sizes[points].min()))
        self.most_size.append(int(self.sizes[points].max()))
        self.below.append(points)
        if len(points) > LEAF:
            widest = own[:, int(np.argmax(own.max(0).astype(int) - own.min(0)))]
            order = points[np.argsort(widest, kind="stable")]
            middle = len(points) // 2
            self.below[here] = (self._add(order[:middle]), self._add(order[middle:]))
        return here

    def search(self, point: int, similarity: Similarity) -> np.ndarray:
        """Points whose overlap with `point` may suffice."""
        own, size = self.counts[point], int(self.sizes[point])
        low, high = size * similarity.percent / 100, size * 100 / similarity.percent
        found, open_boxes = [np.zeros(0, np.int64)], [0]
        while open_boxes:
            boxes = np.array([b for b in open_boxes if self.most_size[b] >= low and self.least_size[b] <= high], np.int64)
            most = np.minimum(self.corners[boxes], own).sum(1, dtype=np.int64)
            open_boxes = []
            for box, overlap in zip(boxes, most):
                if overlap >= similarity.least_overlap(size, max(self.least_size[box], int(low))):
                    below = self.below[box]
                    if isinstance(below, tuple):
                        open_boxes += below
                    else:
                        found.append(below)
        points = np.concatenate(found)
        overlap = np.minimum(self.counts[points], own).sum(1, dtype=np.int64)
        return points[overlap >= similarity.least_overlap(size, self.sizes[points])]


def links(sets: list[np.ndarray], similarity: Similarity) -> list[tuple[int, int]]:
    """Links that connect all sets that any links connect: a spanning forest."""
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    elements, flat = np.unique(np.concatenate(sets), return_inverse=True)
    group = (mix(elements) % np.uint64(GROUPS)).astype(np.int64)
    counts = np.stack([np.bincount(group[flat[a : a + n]], minlength=GROUPS) for a, n in zip(starts, sizes)])
    tree = CountTree(counts.astype(np.uint16 if sizes.max() < 1 << 16 else np.int64), sizes)
    label, out = np.arange(len(sets)), []
    own = np.zeros(len(elements), bool)
    for i in range(len(sets)):
        others = tree.search(i, similarity)
        others = others[(others > i) & (label[others] != label[i])]
        if not len(others):
            continue
        own[:] = False
        own[flat[starts[i] : starts[i] + sizes[i]]] = True
        shared = np.array([np.count_nonzero(own[flat[starts[j] : starts[j] + sizes[j]]]) for j in others])
        for j in others[similarity.percent * (sizes[i] + sizes[others] - shared) <= 100 * shared]:
            if label[j] != label[i]:
                out.append((i, int(j)))
                label[label == label[j]] = label[i]
    return out


def _sets_of_documents(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Each document's key, the name of its set and the set's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                grams, edges = text_sets(data, offsets, width)
                columns = [pa.array(set_names(grams, edges)[0]), pa.array(np.diff(edges).astype(np.int64))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(edges) - 1), *columns], names=[key, "name", "size"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, name long, size long")


def _sharing_blocks(docs: DataFrame, text: str, width: int, similarity: Similarity) -> DataFrame:
    """Pairs of set names (`a`, `b`) that connect all sets sharing a block.

    Keys travel packed by bucket, in one value for each task and bucket.
    """
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = 1 + int(chars * 0.07 // BUCKET_KEYS)

    def pack(keys: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
        bucket = keys % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        high, low = (keys >> np.uint64(56)).astype(np.uint8)[order], (keys >> np.uint64(24)).astype(np.uint32)[order]
        names = names[order]
        spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        parts = [pa.array([x[a:b].tobytes() for _, a, b in spans], pa.binary()) for x in (high, low, names)]
        return pa.RecordBatch.from_arrays([pa.array([i for i, _, _ in spans], pa.int32()), *parts], names=["bucket", "high", "low", "names"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        met = np.zeros(0, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                grams, edges = text_sets(data, offsets, width)
                names, sums = set_names(grams, edges)
                keys, rows = block_keys(grams, edges, sums, similarity)
                # Copies have the same keys; a task sends them once for each set.
                new = np.zeros(len(names), bool)
                new[np.unique(names, return_index=True)[1]] = True
                new &= ~np.isin(names, met)
                met = np.concatenate([met, names[new]])
                kept.append((keys[new[rows]], names[rows][new[rows]]))
                if sum(len(k) for k, _ in kept) > BUCKET_KEYS // 2:
                    yield pack(*map(np.concatenate, zip(*kept)))
                    kept = []
        if kept:
            yield pack(*map(np.concatenate, zip(*kept)))

    def meet(table: pa.Table) -> pa.Table:
        def joined(name: str, kind) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        keys = (joined("high", np.uint8).astype(np.uint64) << np.uint64(32)) | joined("low", np.uint32)
        names = joined("names", np.int64)
        order = np.argsort(keys)
        keys, names = keys[order], names[order]
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
        least = np.repeat(np.minimum.reduceat(names, first) if len(first) else names, np.diff(np.append(first, len(keys))))
        apart = names != least
        pairs = np.unique(np.column_stack([names[apart], least[apart]]), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    packed = docs.select(text).mapInArrow(run, "bucket int, high binary, low binary, names binary")
    return packed.groupBy("bucket").applyInArrow(meet, "a long, b long")


def _tiles(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Add `tile` to sets (`name`, `size`, `area`): sets that may be linked share one.

    Small neighbourhoods share tiles by hash. A large one is cut by size class and hash
    into parts, and a tile takes two parts of the same class or of adjacent ones.
    """
    bounds = F.array(*(F.lit(int(b)) for b in similarity.bounds))
    members = members.withColumn("kind", F.size(F.filter(bounds, lambda b: b <= F.col("size"))))
    areas = members.groupBy("area").agg(F.count("*").alias("in_area"))
    total = members.count()
    small = F.array(F.concat_ws(":", F.lit("s"), F.pmod(F.xxhash64("area"), F.lit(1 + 2 * total // TILE_SETS))))
    kinds = members.groupBy("area", "kind").agg(F.count("*").alias("n"))
    parts = kinds.select("area", "kind", F.ceil(F.col("n") / (TILE_SETS // 2)).cast("int").alias("parts"))
    up = parts.select("area", (F.col("kind") - 1).alias("kind"), F.col("parts").alias("above"))
    down = parts.select("area", (F.col("kind") + 1).alias("kind"), F.col("parts").alias("below"))
    layout = parts.join(areas, "area").join(up, ["area", "kind"], "left").join(down, ["area", "kind"], "left")
    part = F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")

    def upto(count) -> F.Column:
        return F.when(F.coalesce(count, F.lit(0)) > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))

    def named(kind, low, other, high) -> F.Column:
        return F.concat_ws(":", "area", kind, low, other, high)

    kind = F.col("kind")
    large = F.concat(
        F.transform(upto(F.col("parts")), lambda p: named(kind, F.least(p, part), kind, F.greatest(p, part))),
        F.transform(upto(F.col("above")), lambda p: named(kind, part, kind + 1, p)),
        F.transform(upto(F.col("below")), lambda p: named(kind - 1, p, kind, part)),
    )
    tiles = F.when(F.col("in_area") <= TILE_SETS, small).otherwise(large)
    return members.join(layout, ["area", "kind"]).withColumn("tile", F.explode(tiles))


def _tiled_sets(docs: DataFrame, tiles: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """The sets of the documents that `tiles` (key, `tile`) lists, once for each of their tiles.

    Texts are many times larger than keys, so they stay where they are read.
    """
    tiles = broadcast_if_small(tiles, BROADCAST_KEYS)
    texts = docs.select(key, text).join(tiles, key, "left_semi")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                grams, edges = text_sets(data, offsets, width)
                names, _ = set_names(grams, edges)
                packed = pa.array([grams[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(names)), pa.array(names), packed], names=[key, "name", "grams"])

    kind = docs.schema[key].dataType.simpleString()
    packed = texts.mapInArrow(pack, f"`{key}` {kind}, name long, grams binary")
    return packed.join(tiles, key).select("tile", "name", "grams")


def ngram_components(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by n-gram similarity.

    A document's set holds its distinct runs of `width` words; a shorter text gives its
    whole sequence as one. Documents link when their sets' Jaccard similarity reaches
    `percent` hundredths. Returns the key, `n_shingles` (the set's size) and
    `component_id`, the smallest key reachable by links. A document without words, or
    with null text, has an empty set and is linked with nothing. Repeated rows give
    repeated results; a null key belongs to the group of its text but never names it,
    unless the group has no other key. Other columns are not read.
    """
    similarity = Similarity(percent)
    sets = _sets_of_documents(docs, key, text, width).checkpoint()
    areas = connected_components(_sharing_blocks(docs, text, width, similarity))
    areas = areas.unionAll(areas.select("component", "component").distinct().toDF("node", "component"))
    # One document stands for all with the same set.
    names = sets.where("size > 0").groupBy("name", "size").agg(F.min(key).alias(key))
    members = names.join(areas.toDF("name", "area"), "name").checkpoint()
    tiles = _tiles(members, similarity).select(key, F.xxhash64("tile").alias("tile")).checkpoint()

    def compare(table: pa.Table) -> pa.Table:
        names = table["name"].to_numpy()
        found = links([np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]], similarity)
        pairs = names[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    linked = _tiled_sets(docs, tiles, key, text, width).groupBy("tile").applyInArrow(compare, "a long, b long")
    groups = connected_components(linked)
    named = names.join(groups.toDF("name", "component"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    first = named.groupBy("component").agg(F.min(key).alias("component_id"))
    named = named.join(first, "component").select("name", "component_id")
    return sets.join(named, "name", "left").select(
        key,
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id"),
    )
