"""Near-duplicate groups from an n-gram Jaccard join.

A document is the set of its distinct five-word shingles; two documents link
when their sets have a Jaccard similarity of 0.75 or more.  Equal sets are one
class from the start.  Classes meet where they share a key made of min-hashes:
of 25 keys, two classes at the threshold miss all with a probability of one in
a billion, closer ones less.  Where they meet, the work goes in two steps.

* *Stars*: every key has a centre, and each class is compared exactly with the
  centre it shares most keys with.  A few turns join large groups of near copies
  at one comparison per class and turn.
* *Tiles*: classes that share a key and are still apart meet in tiles of similar
  set size.  Every class has a bitmap with the parity of its hashed shingles.
  The bits in which two bitmaps differ bound the overlap from above; pairs that
  could reach the threshold go on to the exact intersection of sorted arrays.

Links never leave the cluster, and pairs inside a group that is already joined
are never formed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.arrow import map_rows
from retailspark.llm.components import components
from retailspark.llm.stored import stored
from retailspark.sources.tables import read_table

SHINGLE_WORDS = 5
#: Similarity from which documents link, as a whole fraction: 75 of 100.
SHARE, OF = 75, 100
KEYS, HASHES_PER_KEY = 25, 2
MIN_BITS, MAX_BITS = 64, 1 << 18
TILE_CLASSES = 2048
#: Stars go on while this share of their pairs links, and more open pairs than so many per meeting are left.
STAR_AGAIN = 5
STAR_YIELD = 0.2
#: Up to so many ids (a few tens of MB) are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
CACHE_WORDS = 200_000
#: Texts turned into shingle sets, or pairs of sets compared, at a time.
SLICE_ROWS = 500

_rng = np.random.default_rng(20)
_FLIP = _rng.integers(0, 2**63, KEYS * HASHES_PER_KEY, np.uint64)[:, None]
_TIMES = _rng.integers(0, 2**63, KEYS * HASHES_PER_KEY, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_P = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, kept for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all five-word shingles.

    Words are lower-cased (A-Z) and split at ASCII white space.  Fewer than five
    words are one shingle, no words are an empty set.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(words.__getitem__, parts), np.uint64, len(parts))
    width = min(len(h), SHINGLE_WORDS)
    n = len(h) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ h[i:i + n]) * _P
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def meeting_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys under which a set can meet similar ones, as signed integers."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    low = None
    for at in range(0, len(shingles), 1 << 14):
        part = ((shingles[None, at:at + (1 << 14)] ^ _FLIP) * _TIMES).min(1)
        low = part if low is None else np.minimum(low, part)
    key = np.arange(KEYS, dtype=np.uint64)
    for i in range(HASHES_PER_KEY):
        key = (key ^ low[i::HASHES_PER_KEY]) * _P
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles that fall on each bit.

    With four to eight bits a shingle few differences cancel out, and hardly a
    pair below the threshold passes the bound.
    """
    width = min(max(4 << max(len(shingles) - 1, 1).bit_length(), MIN_BITS), MAX_BITS)
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little")


def folded(bitmap: np.ndarray, size: int) -> np.ndarray:
    """The bitmap that the same set has with ``size`` bytes."""
    while len(bitmap) > size:
        bitmap = bitmap[:len(bitmap) // 2] ^ bitmap[len(bitmap) // 2:]
    return bitmap


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Exact test on two sorted arrays."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return OF * shared >= SHARE * (len(a) + len(b) - shared)


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set, ``bitmap`` and ``keys``."""
    def make():
        words = WordHashes()

        def step(doc_id, text):
            sets = [shingle_set(t, words) for t in text]
            return {"doc_id": doc_id, "n_shingles": [len(s) for s in sets],
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "bitmap": [parity_bitmap(s).tobytes() for s in sets], "keys": [meeting_keys(s) for s in sets]}
        return step

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make,
                    "doc_id long, n_shingles long, digest binary, bitmap binary, keys array<long>", SLICE_ROWS)


def sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and its sorted ``shingles`` for the classes in ``wanted``
    (``node``, ``doc_id``, ``digest``), read from the texts again."""
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)

    def make():
        words = WordHashes()

        def step(node, digest, text):
            sets = [shingle_set(t, words).tobytes() for t in text]
            own = [i for i, s in enumerate(sets) if hashlib.blake2b(s, digest_size=16).digest() == digest[i]]
            return {"node": [node[i] for i in own], "shingles": [sets[i] for i in own]}
        return step

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("node", "digest", "text"),
                    make, "node long, shingles binary", SLICE_ROWS).dropDuplicates(["node"])


def verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored(sets_of(docs, stored(classes.select("node", "doc_id", "digest").join(ends, "node"))))

    def make():
        def step(a, b, left, right):
            near = [i for i in range(len(a)) if linked(np.frombuffer(left[i], np.uint64), np.frombuffer(right[i], np.uint64))]
            return {"a": [a[i] for i in near], "b": [b[i] for i in near]}
        return step

    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))
    return stored(map_rows(both.select("a", "b", "left", "right"), make, "a long, b long", SLICE_ROWS))


def open_pairs(meetings: DataFrame) -> int:
    """How many pairs of nodes share a key and are not joined, counted by key."""
    by_root = meetings.groupBy("key", "root").agg(F.count("*").cast("double").alias("n"))
    by_key = by_root.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("joined"))
    return by_key.agg(F.sum(F.col("n") * F.col("n") - F.col("joined")) / 2).first()[0] or 0


def star_pairs(meetings: DataFrame, turn: int) -> DataFrame:
    """For each node the one centre it shares most keys with.  Each key has one
    centre, another one at every ``turn``.  Nodes already joined with their
    centre have none."""
    drawn = F.struct(F.xxhash64("node", F.lit(turn)).alias("draw"), "node", "root")
    centres = meetings.groupBy("key").agg(F.min(drawn).alias("centre"))
    shared = (meetings.join(centres, "key").filter(F.col("root") != F.col("centre.root"))
              .groupBy("node", F.col("centre.node").alias("centre")).agg(F.count("*").alias("keys")))
    best = shared.groupBy("node").agg(F.max(F.struct("keys", "centre")).alias("best"))
    # Links share over half of their keys on average; rarer meetings are left to the tiles.
    return best.filter(F.col("best.keys") >= KEYS // 5).select(F.col("node").alias("a"), F.col("best.centre").alias("b"))


def tile_pairs(meetings: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of nodes that share a key, are not joined, and whose sizes and
    bitmaps allow the wanted similarity.

    A tile holds one key and two neighbouring size bands, so that all sizes that
    can link meet.  Tiles with many nodes are split into blocks that meet in
    pairs, so no task holds more than two blocks.  Nodes that share several keys
    are paired under the first of them only, so every pair comes once.
    """
    apart = meetings.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high").select("key")
    rows = (meetings.join(apart, "key").join(classes.select("node", "n_shingles", "bitmap", "keys"), "node")
            .withColumn("band", F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(OF / SHARE) + 1e-9)))
    rows = stored(rows)
    banded = rows.withColumn("tile", F.explode(F.array(F.col("band"), F.col("band") - 1)))
    full = banded.groupBy("key", "tile").agg(F.ceil(F.count("*") / TILE_CLASSES).alias("blocks"), F.count("*").alias("n")).filter("n > 1")
    dealt = (banded.join(full, ["key", "tile"]).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("key", "tile", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "own", "band", "node", "root", "n_shingles", "bitmap", "keys"))
    place = ["key", "tile", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:4] != current:
                    found += possible_pairs(current, rows)
                    current, rows = row[:4], []
                rows.append(row[4:])
            yield _pairs(found)
        yield _pairs(possible_pairs(current, rows))

    return dealt.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "a long, b long")


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def possible_pairs(place: tuple | None, rows: list[tuple]) -> list[tuple[int, int]]:
    """Pairs of one tile that size and bitmap allow.  Rows of the upper band
    alone are left to the next tile, rows of one block to the tile of that block,
    and rows that share an earlier key to the tile of that key."""
    if len(rows) < 2:
        return []
    own, band, node, root, size, bitmap, keys = (list(c) for c in zip(*rows))
    width = min(map(len, bitmap))
    if width >= 8:
        bits = np.stack([folded(np.frombuffer(b, np.uint8), width) for b in bitmap]).view(np.uint64)
    own, band, node, root, size = (np.array(c, np.int64) for c in (own, band, node, root, size))
    key, tile, i, j = place
    earlier = np.array(keys, np.int64)
    earlier = earlier[:, :int(np.flatnonzero(earlier[0] == key)[0])]
    found = []
    for k in range(len(rows) - 1):
        rest = slice(k + 1, None)
        total = size[rest] + size[k]
        ok = (root[rest] != root[k]) & (OF * np.minimum(size[rest], size[k]) >= SHARE * np.maximum(size[rest], size[k]))
        ok &= (band[rest] == tile) | (band[k] == tile)
        if i != j:
            ok &= own[rest] != own[k]
        near = np.flatnonzero(ok)
        if len(near):
            differ = np.bitwise_count(bits[k + 1 + near] ^ bits[k]).sum(1, dtype=np.int64)
            overlap = (total[near] - differ) // 2
            near = near[OF * overlap >= SHARE * (total[near] - overlap)]
            near = near[~(earlier[k + 1 + near] == earlier[k]).any(1)]
            found += [(int(max(node[k], node[k + 1 + m])), int(min(node[k], node[k + 1 + m]))) for m in near]
    return found


def _rooted(nodes: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``nodes`` with the ``root`` of the group they belong to so far."""
    if roots is None:
        return nodes.withColumn("root", F.col("node"))
    return nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Shingle count and group of every row of ``docs`` (``doc_id``, ``text``).

    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that
    links reach.  Null texts, empty ones and those without words link with
    nothing.  Repeated rows stay repeated and share a group; rows with a null
    ``doc_id`` are grouped like others, a group of such rows alone has a null id.
    """
    members = stored(document_sets(docs))
    filled = members.filter("n_shingles > 0")
    classes = stored(
        filled.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                     F.first("bitmap").alias("bitmap"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id()))
    met = classes.select("node", F.explode("keys").alias("key"))
    shared = met.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    meetings = stored(met.join(shared, "key"))

    links, roots = None, None

    def join_groups(pairs: DataFrame) -> float:
        """Join what ``pairs`` link; returns the share of pairs that do."""
        nonlocal links, roots
        pairs = stored(pairs)
        if not (n_pairs := pairs.count()):
            return 0.0
        fresh = verified(pairs, docs, classes)
        if n_links := fresh.count():
            links = fresh if links is None else links.unionByName(fresh)
            roots = components(links)
        return n_links / n_pairs

    n_meetings, turn = meetings.count(), 0
    while join_groups(star_pairs(_rooted(meetings, roots), turn)) > STAR_YIELD and (
            open_pairs(_rooted(meetings, roots)) > STAR_AGAIN * n_meetings):
        turn += 1
    join_groups(tile_pairs(_rooted(meetings, roots), classes))

    grouped = _rooted(classes.select("node", "doc_id", "digest"), roots)
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = stored(grouped.join(smallest, "root").select("digest", "component_id"))
    alone = members.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(named, "digest").select("doc_id", "n_shingles", "component_id").unionByName(alone)


def one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group, with all its
    columns.  Repeated rows of it are dropped too."""
    kept = (near_duplicate_groups(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("kept_id")).distinct())
    return (docs.join(kept, docs["doc_id"].cast("long").eqNullSafe(kept["kept_id"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
