"""Exact nearest vectors by inner product from an impact-ordered index.

Components are small integers.  A block of vectors keeps them as posting
segments: segment 0 holds the postings with the highest quantised impact (the
size of the component), the last one those near zero.  A batch of queries works
through the segments in that order and adds up scores.  After each segment the
rest can change a score by no more than the segment's highest remaining impact
times the query's own weight, so a vector leaves as soon as it provably cannot
be among a query's best, and a query stops when only possible members remain.
Those are scored again exactly.

Every block of vectors meets every batch of queries; a Spark join on the batch
number brings them together as packed matrices.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailspark.llm.stored import stored
from retailspark.sources.tables import read_table

BLOCK_VECTORS = 8192
BATCH_QUERIES = 4096
#: Lowest impact of each segment, as a share of the highest impact in the block.
SEGMENTS = (0.25, 0.0)
QUERY_STEP = 512


def to_integers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``parts``: floor(``scale`` * component) as integers.

    Null vectors, and those with a null, infinite or undefined component, are
    left out; so are rows with a null id, which no result could name.
    """
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
    return (vectors.filter(usable & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("parts")))


def segments(block: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Posting segments of a block by falling impact, each with the highest
    impact that is still to come after it."""
    impact = np.abs(block)
    top = float(impact.max(initial=0))
    out, above = [], np.inf
    for share in SEGMENTS:
        low = top * share
        out.append((np.where((impact >= low) & (impact < above), block, 0.0), low))
        above = low
    return out


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best of ``block`` for each query: query position, vector position, score.

    Vectors with the query's own id take no part; ties go to the smaller id.
    """
    parts = segments(block)
    weight = np.abs(queries).sum(1)
    norm = np.abs(queries).max(1, initial=0)
    alive = np.arange(len(block))
    score = np.zeros((len(queries), len(block)))
    own = query_ids[:, None] == ids[None, :]
    depth = min(k, len(block))
    for part, rest in parts:
        score += queries @ part[alive].T
        if not rest:
            break
        # What a vector can still gain or lose: its small components, each below `rest`.
        small = np.where(np.abs(block[alive]) < rest, np.abs(block[alive]), 0)
        slack = np.minimum(weight[:, None] * rest, norm[:, None] * small.sum(1)[None, :])
        floor = np.where(own[:, alive], -np.inf, score - slack)
        if floor.shape[1] > depth:
            proven = np.partition(floor, floor.shape[1] - depth, axis=1)[:, floor.shape[1] - depth]
            possible = ((score + slack) >= proven[:, None]).any(0)
            alive, score = alive[possible], score[:, possible]
    exact = np.where(own[:, alive], -np.inf, score)
    if len(alive) > depth:
        cut = np.partition(exact, len(alive) - depth, axis=1)[:, len(alive) - depth]
        query, vector = np.nonzero(exact >= cut[:, None])
    else:
        query, vector = np.nonzero(np.ones_like(exact, bool))
    real = np.isfinite(exact[query, vector])
    query, vector = query[real], vector[real]
    found = exact[query, vector]
    order = np.lexsort((ids[alive[vector]], -found, query))
    query, vector, found = query[order], vector[order], found[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    keep = place < k
    return query[keep], alive[vector[keep]], found[keep]


def _packed(rows: DataFrame, group: str, width: int) -> DataFrame:
    """One row per ``group``: ids and components of its vectors as matrices."""
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        matrix = np.array(part["parts"].tolist(), np.int32).reshape(len(part), width)
        return pd.DataFrame({group: [part[group].iloc[0]], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                             "matrix": [matrix.tobytes()]})

    return rows.groupBy(group).applyInPandas(pack, f"{group} int, ids binary, matrix binary")


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``parts`` (integers); ``is_query`` is a
    condition on them.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``.  Shorter vectors count as filled up with zeros; repeated rows
    count once; without vectors or queries the result is empty.
    """
    vectors = stored(vectors.dropDuplicates())
    n, n_queries, width = vectors.agg(F.count("*"), F.count_if(is_query), F.max(F.size("parts"))).first()
    blocks, batches = math.ceil(n / BLOCK_VECTORS) or 1, math.ceil(n_queries / BATCH_QUERIES) or 1
    width = max(width or 0, 1)
    vectors = vectors.withColumn("parts", F.concat("parts", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("parts"))))

    def dealt(number: int, seed: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(number)).cast("int")

    index = _packed(vectors.withColumn("block", dealt(blocks, 1)), "block", width)
    asked = _packed(vectors.filter(is_query).withColumn("batch", dealt(batches, 2)), "batch", width)
    pairs = (index.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
             .join(asked.select("batch", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries")), "batch"))

    def search(parts):
        for part in parts:
            for row in part.itertuples(index=False):
                ids, block = np.frombuffer(row.ids, np.int64), np.frombuffer(row.matrix, np.int32)
                wanted, queries = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.queries, np.int32)
                block, queries = block.reshape(-1, width).astype(float), queries.reshape(-1, width).astype(float)
                for at in range(0, len(wanted), QUERY_STEP):
                    q, v, score = best_in_block(queries[at:at + QUERY_STEP], wanted[at:at + QUERY_STEP], block, ids, k)
                    yield pd.DataFrame({"query_id": wanted[at:at + QUERY_STEP][q], "vec_id": ids[v], "score": score.astype(np.int64)})

    found = pairs.repartition(blocks * batches, "block", "batch").mapInPandas(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five best neighbours of every fiftieth embedding among all others."""
    return top_k(to_integers(read_table(spark, sf_dir, "embeddings")), F.col("vec_id") % 50 == 0)
