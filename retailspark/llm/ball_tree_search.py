"""Ranked lexical search with sparse ball trees.

A document is a sparse vector with one whole number for every term that an item
asks for, an item a vector of term weights, and the score is their inner product.
The documents are cut into blocks where they lie.  Each block becomes a tree of
balls, a ball being the mean of its documents and the distance of the furthest.
No document of a ball can score more than the mean does plus the item's length
times that distance.  The search opens the most promising ball first and stops
once no ball can reach the item's best scores so far.  The bound is computed in
doubles and rounded up; documents in opened leaves are scored in whole numbers.

Texts on different subjects share few terms.  So distances are kept apart by
groups of terms that occur together, and a ball is skipped if it is small in the
groups that an item asks for, however large it is in others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailspark.llm.arrow import map_rows
from retailspark.llm.stored import stored
from retailspark.sources.tables import read_table

TOP = 10
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 500
BLOCK_DOCS, BLOCK_TERMS, LEAF_DOCS = 8192, 4_000_000, 64
SPLIT_ROUNDS = 5
#: Terms fall into two to the power of so many groups.
GROUP_LEVELS = 4
#: Relative error allowed for in bounds; sums of doubles here stay far below it.
ROUNDING = 1e-9
SEPARATORS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
#: Turns ASCII other than letters and digits into blanks and A-Z into a-z, byte by byte.
FOLD = bytes(32 if b in SEPARATORS else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with a-z for A-Z."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def term_counts(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and of the ``known`` terms it holds
    the numbers (``ids``) and occurrences (``tf``)."""
    def make():
        def step(doc_id, text):
            out = {"doc_id": doc_id, "n": [], "ids": [], "tf": []}
            for t in text:
                found = terms(t)
                own = np.fromiter((i for i in map(known.get, found) if i is not None), np.int64)
                ids, tf = np.unique(own, return_counts=True)
                out["n"].append(len(found))
                out["ids"].append(ids)
                out["tf"].append(tf)
            return out
        return step

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL"), make,
                    "doc_id long, n long, ids array<int>, tf array<long>")


@dataclass
class Rows:
    """Sparse document vectors, one after the other."""

    doc_id: np.ndarray
    length: np.ndarray
    ids: np.ndarray
    values: np.ndarray

    def only(self, keep: np.ndarray) -> Rows:
        inside = np.repeat(keep, self.length)
        return Rows(self.doc_id[keep], self.length[keep], self.ids[inside], self.values[inside])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of every document with one dense vector."""
        return np.add.reduceat(dense[self.ids] * self.values, np.cumsum(self.length) - self.length)


@dataclass
class Ball:
    number: int
    rows: Rows | None = None
    inside: list[Ball] = field(default_factory=list)


def halves(rows: Rows, values: np.ndarray, n_terms: int) -> tuple[Rows, Rows]:
    """Two halves of ``rows``, like documents together.

    The cut runs across a line that starts between two distant documents and
    then follows the means of the halves.
    """
    scaled, ends = Rows(rows.doc_id, rows.length, rows.ids, values), np.cumsum(rows.length)

    def dense(row: int) -> np.ndarray:
        part = slice(ends[row] - rows.length[row], ends[row])
        return np.bincount(rows.ids[part], values[part], n_terms)

    one = dense(int(np.add.reduceat(values ** 2, ends - rows.length).argmax()))
    line = one - dense(int(scaled.times(one).argmin()))
    half = np.zeros(len(ends), bool)
    for _ in range(SPLIT_ROUNDS):
        half[:] = False
        half[np.argsort(scaled.times(line), kind="stable")[len(half) // 2:]] = True
        line = np.bincount(rows.ids, np.where(np.repeat(half, rows.length), values, -values), n_terms)
    return rows.only(half), rows.only(~half)


def term_groups(rows: Rows, scale: np.ndarray, levels: int = GROUP_LEVELS) -> np.ndarray:
    """Group of every term: the part of ``rows`` in which it is most at home."""
    parts = [rows]
    for _ in range(levels):
        parts = [h for p in parts for h in (halves(p, p.values * scale[p.ids], len(scale)) if len(p.doc_id) > 1 else (p,))]
    return np.stack([np.bincount(p.ids, minlength=len(scale)) / len(p.doc_id) for p in parts]).argmax(0)


def grow(rows: Rows, scale: np.ndarray, groups: np.ndarray, centres: list[np.ndarray], radii: list[np.ndarray]) -> Ball:
    """Tree over ``rows``; centres and radii of its balls go to the two lists.

    Distances are taken after multiplying each term by ``scale``, in every group
    of terms by itself.
    """
    values, n_docs, n_groups = rows.values * scale[rows.ids], len(rows.doc_id), int(groups.max()) + 1
    centre = np.bincount(rows.ids, values, len(scale)) / n_docs
    own = np.bincount(groups, centre ** 2, n_groups)
    place = np.repeat(np.arange(n_docs) * n_groups, rows.length) + groups[rows.ids]
    away = np.bincount(place, values * (values - 2 * centre[rows.ids]), n_docs * n_groups).reshape(n_docs, n_groups) + own
    square = np.bincount(place, values ** 2, n_docs * n_groups).reshape(n_docs, n_groups) + own
    ball = Ball(len(centres))
    centres.append(centre)
    radii.append(np.sqrt((np.maximum(away, 0) + ROUNDING * square).max(0)))
    if n_docs <= LEAF_DOCS or (radii[-1] ** 2).sum() <= 1e-6 * square.max():
        ball.rows = rows
    else:
        ball.inside = [grow(half, scale, groups, centres, radii) for half in halves(rows, values, len(scale))]
    return ball


@dataclass
class Best:
    """The best scores so far of one item, best first, ties by document."""

    k: int
    score: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    doc_id: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def floor(self) -> int:
        """No lower score can enter any more."""
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def add(self, score: np.ndarray, doc_id: np.ndarray) -> None:
        good = score >= self.floor()
        if good.any():
            score, doc_id = np.concatenate((self.score, score[good])), np.concatenate((self.doc_id, doc_id[good]))
            order = np.lexsort((doc_id, -score))[:self.k]
            self.score, self.doc_id = score[order], doc_id[order]


@dataclass
class Search:
    """Items as term numbers, the weight of every term, and what they found."""

    items: list[np.ndarray]
    weight: np.ndarray
    best: list[Best]
    groups: np.ndarray | None = None
    opened: int = 0
    seen: int = 0

    def block(self, rows: Rows) -> None:
        """Search one block of documents for all items."""
        # Score = sum of (root of weight) * (root of weight * value): both sides carry the weight.
        root, centres, radii = np.sqrt(self.weight.astype(float)), [], []
        if self.groups is None:
            self.groups = term_groups(rows, root)
        tree = grow(rows, root, self.groups, centres, radii)
        centres, radii, query = np.array(centres), np.array(radii), np.zeros(len(self.weight), np.int64)
        for item, best in zip(self.items, self.best):
            reach = np.sqrt(np.bincount(self.groups[item], self.weight[item], radii.shape[1]))
            bound = (centres[:, item] @ root[item] + radii @ reach) * (1 + ROUNDING)
            query[item] = self.weight[item]
            self.seen += len(rows.doc_id)
            heap = [(-bound[0], 0, tree)]
            while heap and -heap[0][0] >= best.floor():
                _, _, ball = heapq.heappop(heap)
                if ball.rows is not None:
                    self.opened += len(ball.rows.doc_id)
                    best.add(ball.rows.times(query), ball.rows.doc_id)
                for part in ball.inside:
                    heapq.heappush(heap, (-bound[part.number], part.number, part))
            query[item] = 0


def term_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    """Thousandfold log of how rare a term is, as whole numbers."""
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)


def impacts(tf: np.ndarray, n: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Part of a score that a term's occurrences earn in a document of ``n`` terms."""
    length = 10 + (90 * n * n_docs) // n_terms
    return (1_000_000_000 * tf) // (1000 * tf + 8 * length)


def blocks(batches: Iterator[pa.RecordBatch], n_docs: int, n_terms: int) -> Iterator[Rows]:
    """Documents with a known term, in blocks of a bounded size."""
    parts, docs, size = [], 0, 0

    def joined() -> Rows:
        return Rows(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("doc_id", "length", "ids", "values")))

    for batch in batches:
        doc_id, n, ids, tf = batch.columns
        length = np.diff(ids.offsets.to_numpy())
        values = impacts(tf.flatten().to_numpy(), np.repeat(n.to_numpy(), length), n_docs, n_terms)
        part = Rows(doc_id.to_numpy(), length, ids.flatten().to_numpy(), values)
        parts.append(part.only(length > 0))
        docs, size = docs + len(parts[-1].doc_id), size + len(parts[-1].ids)
        if docs >= BLOCK_DOCS or size >= BLOCK_TERMS:
            yield joined()
            parts, docs, size = [], 0, 0
    if docs:
        yield joined()


def search_pass(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """Candidates of each item from every task: ``item`` (place in ``items``),
    ``doc_id`` and exact ``score``."""
    known = {t: i for i, t in enumerate(sorted({t for _, own in items for t in own}))}
    counts = stored(term_counts(docs, known))
    n_docs, n_terms = counts.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(known), np.int64)
    for row in counts.select(F.explode("ids").alias("id")).groupBy("id").count().collect():  # one row a known term
        holding[row["id"]] = row["count"]
    weight = term_weights(n_docs, holding)
    asked = [np.array(sorted({known[t] for t in own}), np.int64) for _, own in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(asked, weight, [Best(k) for _ in asked])
        for rows in blocks(batches, n_docs, n_terms):
            search.block(rows)
        yield pa.RecordBatch.from_pydict({
            "item": pa.array(np.repeat(np.arange(len(asked)), [len(b.score) for b in search.best]), pa.int32()),
            "doc_id": pa.array([d for b in search.best for d in b.doc_id], pa.int64()),
            "score": pa.array([s for b in search.best for s in b.score], pa.int64())})

    return counts.select("doc_id", "n", "ids", "tf").mapInArrow(run, "item int, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for every item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; ties go to
    the smaller ``doc_id``, and documents that score 0 are left out.  Items and
    documents without a term, null ones included, find nothing and are not
    found.  Repeated item rows count once, rows with a null ``doc_id`` not at
    all; repeated documents are ranked one by one.
    """
    spark = docs.sparkSession
    asked = stored(items.select(F.col("item_id").cast("long"), "text").distinct())
    passes = -(-asked.count() // ITEMS_PER_PASS)
    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(passes):
        part = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        own = sorted(((r.item_id, terms(r.text)) for r in part), key=lambda i: (i[0] is None, i[0] or 0, i[1]))
        if not any(t for _, t in own):
            continue
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(own)], "item int, item_id long")
        best = (search_pass(docs, own, k).withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)
                .join(F.broadcast(names), "item"))  # at most about ITEMS_PER_PASS rows
        found = found.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
