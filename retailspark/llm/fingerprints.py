"""Document fingerprints: a sketch whose size follows the text.

A text's shingles are its runs of eight characters.  The sketch keeps every
shingle hash below a fixed fraction of the hash range, so two sketches always
sample the same shingles: their overlap estimates how much of one text another
one contains, even if one is a page and the other a book, and the union of two
sketches is the sketch of both texts together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.arrow import map_rows
from retailspark.sources.tables import read_table

#: One shingle in so many is kept.
FRACTION = 16
SHINGLE_CHARS = 8
PIECE_CHARS = 1 << 18
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def sketch(text: str | None) -> np.ndarray:
    """Sorted distinct hashes (32 bits) of the kept shingles of the whole text.

    If no hash is low enough, the lowest one is kept, so only an empty text has
    an empty sketch.  A text shorter than a shingle is one shingle.  Long texts
    are hashed piece by piece.
    """
    if not text:
        return np.zeros(0, np.uint32)
    kept, lowest = [], []
    for at in range(0, max(len(text) - SHINGLE_CHARS + 1, 1), PIECE_CHARS):
        piece = text[at:at + PIECE_CHARS + SHINGLE_CHARS - 1]
        h = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        width = 1
        while width < SHINGLE_CHARS and len(h) > width:
            h = (h[:-width] * _A) ^ (h[width:] + (h[:-width] >> np.uint64(29)))
            width *= 2
        h = (h ^ (h >> np.uint64(32))) * _B
        h ^= h >> np.uint64(29)
        h *= _A
        kept.append((h[h < np.uint64(2**64 // FRACTION)] >> np.uint64(28)).astype(np.uint32))
        lowest.append(h.min())
    found = np.unique(np.concatenate(kept))
    return found if len(found) else np.array([min(lowest) >> np.uint64(28)]).astype(np.uint32)


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of ``part``'s shingles that ``whole`` has, from sketches.

    Two empty sketches are alike (1); an empty and a filled one are not (0).
    """
    if not len(part) or not len(whole):
        return float(len(part) == len(whole))
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch of two texts together."""
    return np.union1d(a, b)


def written(values: np.ndarray) -> str:
    """A sketch as text: eight hexadecimal digits per hash."""
    return values.astype(">u4").tobytes().hex()


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; null counts as empty text."""
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"),
                    lambda: lambda doc_id, text: {"doc_id": doc_id, "fingerprint": [written(sketch(t)) for t in text]},
                    "doc_id long, fingerprint string")


def spliced(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal ``doc_id``, ``text`` into ``ranges`` slices of descending ``doc_id``.

    Column ``slice`` counts from the highest ids.  The rows with the highest id
    of a slice also go, marked ``ahead``, to the slice before it (those of the
    first to the last), so every slice knows which document follows its own
    last one and each text moves once, or twice at a slice's edge.
    """
    ids = docs.select("doc_id")
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(ids.approxQuantile("doc_id", shares, 0.2 / ranges)), reverse=True) if shares else []
    edges = F.array(*[F.lit(int(b)) for b in bounds]) if bounds else F.array().cast("array<bigint>")
    # Ids above the first bound are slice 0; null ids come last of all.
    piece = F.when(F.col("doc_id").isNull(), F.lit(len(bounds))).otherwise(
        F.size(F.filter(edges, lambda b: F.col("doc_id") < b)))
    tops = {r["slice"]: r["top"] for r in
            ids.groupBy(piece.alias("slice")).agg(F.max("doc_id").alias("top")).collect()}
    if not tops:
        return docs.select(F.lit(0).alias("slice"), F.lit(False).alias("ahead"), "doc_id", "text")
    order = sorted(tops)
    before = {s: order[i - 1] for i, s in enumerate(order)}
    slices = range(order[-1] + 1)
    highest = F.array(*[F.lit(tops.get(s)).cast("long") for s in slices])
    previous = F.array(*[F.lit(before.get(s)).cast("int") for s in slices])
    is_top = F.col("doc_id").eqNullSafe(F.get(highest, piece))
    target = F.when(is_top, F.get(previous, piece))
    own = F.struct(piece.alias("slice"), F.lit(False).alias("ahead"))
    extra = F.struct(target.alias("slice"), F.lit(True).alias("ahead"))
    return (docs.withColumn("to", F.explode(F.when(target.isNull(), F.array(own)).otherwise(F.array(own, extra))))
            .select("to.slice", "to.ahead", "doc_id", "text"))


def compare_with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text and the same text after an edit.

    The edit replaces the last third by the start of the next document in
    descending ``doc_id``; the first follows the last.  Null texts are empty,
    equal ids are ordered by text, null ids come last, and a lone document is
    followed by itself.  ``near_edited`` and ``near_next`` say how much of the
    text its edited form and the next document contain.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    if ranges is None:
        ranges = 2 * max(docs.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = with_next(docs, min(ranges, 4096))
    order = [F.col("slice"), F.col("ahead"), F.col("doc_id").desc_nulls_last(), F.col("text")]
    fields = [pa.field("doc_id", pa.int64()), pa.field("n_chars", pa.int64()), pa.field("edited_sha256", pa.string()),
              pa.field("fingerprint", pa.string()), pa.field("edited_fingerprint", pa.string()),
              pa.field("near_edited", pa.float64()), pa.field("near_next", pa.float64())]
    schema = pa.schema(fields)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, closed = None, None, False
        for batch in batches:
            out = []
            for piece, ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if piece != current:
                    held, current, closed = None, piece, False
                if closed:
                    continue
                mine = (doc_id, text, sketch(text))
                if held is not None:
                    edited = spliced(held[1], text)
                    after = sketch(edited)
                    out.append((held[0], len(held[1]), hashlib.sha256(edited.encode()).hexdigest(), written(held[2]),
                                written(after), containment(held[2], after), containment(held[2], mine[2])))
                held, closed = mine, ahead
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=schema)

    return (dealt.repartition("slice").sortWithinPartitions(*order)
            .mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return compare_with_next(read_table(spark, sf_dir, "documents"))
