"""Near-duplicate embeddings by cross-polytope hashing.

A hash rotates a vector at random (sign flips and Hadamard transforms) and takes
the axis it comes closest to.  Three such axes make a bucket; a vector also enters
the buckets next to its own, and all of this in ten tables.  Two vectors with a
cosine of 0.9 share a bucket in 99.8 of 100 cases, closer ones more often.

Equal vectors are one class from the start.  Then the classes are joined in steps
whose cost follows the number of rows, also where a third of them is alike:

* *Stars*: each class is compared with one class of its buckets, the same for many.
* *Tiles*: in buckets that still hold several groups, all classes outside the
  largest group are compared with the whole bucket, block by block.
* *Counts*: links are counted inside the groups, every pair of classes once.

Every link is checked with the exact cosine, and no table of pairs is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.components import components
from retailspark.llm.stored import stored
from retailspark.sources.tables import read_table

LEAST_COSINE = 0.9
TABLES, AXES, PROBES, NEAREST = 10, 3, 4, 3
BLOCK, STRIP = 4096, 512
#: Stars go on while they link at least this share of the classes that they compare.
STAR_YIELD = 0.2


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


@cache
def sign_flips(width: int) -> np.ndarray:
    """Three rows of signs for every rotation."""
    return np.random.default_rng(width).choice(np.array([-1.0, 1.0]), (TABLES, AXES, 3, width))


def buckets(units: np.ndarray) -> np.ndarray:
    """Bucket numbers of every row of ``units``, ``PROBES`` for each table."""
    n, size = units.shape
    width = 1 << max(size - 1, 1).bit_length()
    x = np.zeros((n, width))
    x[:, :size] = units
    choices, out = np.array(list(product(range(NEAREST if width > 2 else 2), repeat=AXES))), []
    for table, flips in enumerate(sign_flips(width)):
        cost, code = 0, 0
        for axis, signs in enumerate(flips):
            turned = x
            for flip in signs:
                turned = hadamard(turned * flip)
            near = np.argsort(-np.abs(turned), 1, kind="stable")[:, :NEAREST]
            value = np.take_along_axis(turned, near, 1)
            gap = (np.abs(value[:, :1]) - np.abs(value)) ** 2
            cost = cost + gap[:, choices[:, axis]]
            code = code * (2 * width) + (2 * near + (value > 0))[:, choices[:, axis]]
        best = np.argsort(cost, 1, kind="stable")[:, :PROBES]
        # Width, table and axes have bits of their own, so vectors of different lengths never meet.
        out.append(np.take_along_axis(code, best, 1) % (1 << 42) | table << 42 | size << 46)
    return np.concatenate(out, 1)


def unit_rows(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and unit vectors of all rows of equal length, length by length."""
    lengths, flat = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths):
        at = np.flatnonzero(lengths == size)
        rows = flat[starts[at][:, None] + np.arange(size)]
        rows = rows / np.abs(rows).max(1, keepdims=True)
        yield at, rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def digested(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` in doubles and a ``digest`` of it; null where the
    vector cannot be compared with any other."""
    x = F.transform(F.col("embedding").cast("array<double>"), lambda v: v + F.lit(0.0))  # no negative zeros
    usable = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    return (vectors.select(F.col("vec_id").cast("long"), x.alias("embedding"))
            .withColumn("digest", F.when(usable, F.struct(F.xxhash64("embedding").alias("one"), F.xxhash64(F.lit(1), "embedding").alias("two")))))


def hashed_classes(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors: ``digest``, ``node``, ``copies``, smallest ``vec_id``,
    ``unit`` vector and ``keys`` of its buckets."""
    classes = (vectors.filter("digest IS NOT NULL").groupBy("digest")
               .agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding"))
               .select("digest.*", F.monotonically_increasing_id().alias("node"), "copies", "vec_id", "embedding"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, units in unit_rows(batch.column(5)):
                keys = buckets(units)
                kept = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([
                    *kept.columns[:5], pa.array([u.tobytes() for u in units], pa.binary()),
                    pa.array(list(keys), pa.list_(pa.int64()))], names=[*batch.schema.names[:5], "unit", "keys"])

    return stored(classes.mapInArrow(
        run, "one long, two long, node long, copies long, vec_id long, unit binary, keys array<long>"))


def unpacked(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def star_links(meetings: DataFrame, classes: DataFrame, turn: int) -> tuple[int, DataFrame]:
    """Compare every class with the one centre that it shares most buckets with.

    Returns the number of comparisons and the links ``a``, ``b`` found.  Every
    bucket has one centre, another one at each ``turn``.
    """
    centres = meetings.groupBy("key").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("draw"), "node", "root")).alias("c"))
    best = (meetings.join(centres, "key").filter(F.col("root") != F.col("c.root"))
            .groupBy("node", F.col("c.node").alias("centre")).count()
            .groupBy("node").agg(F.max(F.struct("count", "centre")).alias("best")))
    pairs = stored(best.select(F.col("node").alias("a"), F.col("best.centre").alias("b")))
    units = classes.select("node", "unit")
    both = (pairs.join(units.toDF("a", "left"), "a").join(units.toDF("b", "right"), "b").select("a", "b", "left", "right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [float(np.frombuffer(x) @ np.frombuffer(y)) >= LEAST_COSINE
                    for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.count(), stored(both.mapInArrow(run, "a long, b long"))


def by_tile(rows: DataFrame, place: list[str], work: Callable[[list[tuple]], dict], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each tile, a tile being all rows that agree in
    ``place``; it gets the other columns and returns output columns."""
    width = len(place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:width] != current:
                    if len(held) > 1:
                        yield pa.RecordBatch.from_pydict(work(held))
                    current, held = row[:width], []
                held.append(row[width:])
        if len(held) > 1:
            yield pa.RecordBatch.from_pydict(work(held))

    rows = rows.select(*place, *(c for c in rows.columns if c not in place))
    return rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(run, schema)


def spanning_links(rows: list[tuple]) -> dict:
    """Links that join what the left and right rows of a tile link, one a class at most."""
    left, node, unit = (list(c) for c in zip(*rows))
    left, node, units = np.array(left), np.array(node), unpacked(unit)
    ours, theirs = np.flatnonzero(left), np.flatnonzero(~left)
    label = np.unique(node, return_inverse=True)[1]  # a class on both sides is one
    first = node[np.unique(label, return_index=True)[1]]
    group = np.arange(len(first))
    near = [(strip, units[strip] @ units[theirs].T >= LEAST_COSINE) for strip in np.array_split(ours, -(-len(ours) // STRIP) or 1)]
    near = [(strip[hit.any(1)], hit[hit.any(1)]) for strip, hit in near]
    while True:
        before = group.copy()
        for strip, hit in near:
            if len(strip):
                low = np.minimum(np.where(hit, group[label[theirs]], len(group)).min(1), group[label[strip]])
                np.minimum.at(group, label[strip], low)
                np.minimum.at(group, label[theirs], np.where(hit, low[:, None], len(group)).min(0))
        if (group == before).all():
            break
    joined = np.flatnonzero(group != np.arange(len(group)))
    return {"a": first[joined], "b": first[group[joined]]}


def tile_links(meetings: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join the groups still apart in a bucket.

    Classes outside a bucket's largest group are the left side, the whole bucket
    is the right side; both are cut into blocks, and each left block meets each
    right one.
    """
    sizes = meetings.groupBy("key", "root").agg(F.count("*").alias("n"))
    keys = (sizes.groupBy("key").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n"))
            .filter(F.col("n") > F.col("most.n"))
            .select("key", F.col("most.root").alias("main"), F.ceil(F.col("n") / BLOCK).alias("rights"),
                    F.ceil((F.col("n") - F.col("most.n")) / BLOCK).alias("lefts")))
    rows = meetings.join(keys, "key")

    def block(count: str) -> F.Column:
        return F.pmod(F.xxhash64("node"), F.col(count))

    def every(count: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    left = rows.filter("root != main").select("key", "node", "rights", block("lefts").alias("i")).select(
        "key", "i", every("rights").alias("j"), F.lit(True).alias("left"), "node")
    right = rows.select("key", "node", "lefts", block("rights").alias("j")).select(
        "key", every("lefts").alias("i"), "j", F.lit(False).alias("left"), "node")
    tiles = left.unionByName(right).join(classes.select("node", "unit"), "node").select("key", "i", "j", "left", "node", "unit")
    return stored(by_tile(tiles, ["key", "i", "j"], spanning_links, "a long, b long"))


def counted_links(rows: list[tuple]) -> dict:
    """Number of vectors that each class of a tile links to.  A tile holds one
    block of a group, or two that are only compared with each other."""
    first, node, copies, unit = (list(c) for c in zip(*rows))
    first, node, copies, units = np.array(first), np.array(node), np.array(copies), unpacked(unit)
    ours, theirs = (np.flatnonzero(first), np.flatnonzero(~first)) if not first.all() else (np.arange(len(node)),) * 2
    links = np.zeros(len(node), np.int64)
    for strip in np.array_split(ours, -(-len(ours) // STRIP)):
        hit = units[strip] @ units[theirs].T >= LEAST_COSINE
        links[strip] += hit @ copies[theirs]
        if not first.all():
            links[theirs] += copies[strip] @ hit
    if first.all():
        links -= copies  # a class is no neighbour of itself; its copies are counted apart
    return {"node": node, "links": links}


def link_counts(grouped: DataFrame) -> DataFrame:
    """``node`` and the number of vectors of other classes that it ``links`` to."""
    sizes = grouped.groupBy("root").agg(F.count("*").alias("n")).filter("n > 1").select("root", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    dealt = (grouped.join(sizes, "root").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    tiles = dealt.select("root", "i", "j", (F.col("own") == F.col("i")).alias("first"), "node", "copies", "unit")
    return by_tile(tiles, ["root", "i", "j"], counted_links, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Links and group of every row of ``vectors`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``n_links`` (other rows with a cosine of 0.9 or more),
    ``component_id`` (smallest ``vec_id`` that links reach) and ``kept``, true for
    that smallest one.  Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing, and vectors of different lengths
    not with each other.  Repeated rows link with each other and are all kept or
    all dropped.
    """
    whole = digested(vectors)
    classes = hashed_classes(whole)
    met = classes.select("node", F.explode("keys").alias("key"))
    meetings = stored(met.join(met.groupBy("key").count().filter("count > 1").select("key"), "key"))
    links, roots = None, None

    def rooted(nodes: DataFrame) -> DataFrame:
        if roots is None:
            return nodes.withColumn("root", F.col("node"))
        return nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    def joined(fresh: DataFrame) -> None:
        nonlocal links, roots
        links = fresh if links is None else links.unionByName(fresh)
        roots = components(links)

    turn = 0
    while True:
        compared, fresh = star_links(rooted(meetings), classes, turn)
        found = fresh.count()
        if found:
            joined(fresh)
        turn += 1
        if not found or found < STAR_YIELD * compared:
            break
    joined(tile_links(rooted(meetings), classes))

    grouped = stored(rooted(classes.drop("keys")))
    groups = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    named = stored(grouped.join(groups, "root").join(link_counts(grouped), "node", "left").select(
        F.struct("one", "two").alias("digest"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return whole.select("vec_id", "digest").join(named, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
