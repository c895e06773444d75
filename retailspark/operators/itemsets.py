"""Counts of the baskets that hold each frequent set of items.

Baskets are packed into blocks with one bit per item and basket.  Sets grow by
one item a pass: every task counts all candidates over its blocks with bitwise
operations, and Spark adds the counts up.  Shuffled rows depend on the number of
candidates, not on the size of baskets, and a pass reads only the blocks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.session import stored

# Candidates that are counted at once: their bits stay within a core's cache.
CANDIDATES_PER_STEP = 512


def pack(baskets: pa.ListArray, items: pa.Array) -> np.ndarray:
    """One row of bits per item, one bit per basket, in whole 64-bit words."""
    at = pc.index_in(baskets.flatten(), items)
    known = at.is_valid().to_numpy(zero_copy_only=False)
    owner = pc.list_parent_indices(baskets).to_numpy()[known]
    grid = np.zeros((len(items), -(-len(baskets) // 64) * 64), bool)
    grid[at.drop_null().to_numpy(), owner] = True
    return np.packbits(grid, axis=1).view(np.uint64)


def count_sets(bits: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """For every row of item numbers in ``sets`` the baskets that hold them all."""
    counts = np.empty(len(sets), np.int64)
    for start in range(0, len(sets), CANDIDATES_PER_STEP):
        part = sets[start:start + CANDIDATES_PER_STEP]
        both = bits[part[:, 0]]
        for column in part.T[1:]:
            both &= bits[column]
        counts[start:start + len(part)] = np.bitwise_count(both).sum(1, dtype=np.int64)
    return counts


def larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one item more of which every part is in ``sets``."""
    known, ends = set(sets), defaultdict(list)
    for s in sorted(sets):
        ends[s[:-1]].append(s[-1])
    grown = (start + pair for start, last in ends.items() for pair in combinations(last, 2))
    return [s for s in grown if all(s[:i] + s[i + 1:] in known for i in range(len(s) - 2))]


def _counted(blocks: DataFrame, n_items: int, sets: list[tuple[int, ...]], least: int) -> dict[tuple[int, ...], int]:
    candidates = np.array(sets, np.int32)

    def count(batches):
        total = np.zeros(len(candidates), np.int64)
        for batch in batches:
            for block in batch.column(0):
                total += count_sets(np.frombuffer(block.as_buffer(), np.uint64).reshape(n_items, -1), candidates)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["candidate", "n"])

    sums = blocks.mapInArrow(count, "candidate long, n long").groupBy("candidate").agg(F.sum("n").alias("n"))
    return {sets[r.candidate]: r.n for r in sums.filter(F.col("n") >= least).collect()}


def frequent_sets(basket_df: DataFrame, min_support: float, max_size: int | None = None) -> tuple[DataFrame, int]:
    """Every set of up to ``max_size`` items (any size if none is given) that at
    least ``min_support`` of the baskets hold, and the number of baskets.

    ``basket_df`` has a column ``items`` with distinct items.  Returns ``itemset``
    (sorted) and ``n``, its baskets.  Only frequent sets reach the driver: their
    number depends on the support, not on the number of baskets.
    """
    spark = basket_df.sparkSession
    data = stored(basket_df.select("items"))
    total = data.count()
    least = max(1, math.ceil(Fraction(str(min_support)) * total))
    single = (data.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
              .filter(F.col("n") >= least).collect())
    counts = {r.item: r.n for r in single}
    names = sorted(counts)
    level = {(i,): counts[name] for i, name in enumerate(names)}
    found = dict(level)

    def encode(batches):
        items = pa.array(names, pa.string())
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([pack(batch.column(0), items).tobytes()])], ["bits"])

    if names and max_size != 1:
        blocks = stored(data.mapInArrow(encode, "bits binary"))
        size = 1
        while size != max_size and (candidates := larger_sets(list(level))):
            level = _counted(blocks, len(names), candidates, least)
            found.update(level)
            size += 1
    rows = pa.table({"itemset": pa.array([[names[i] for i in s] for s in found], pa.list_(pa.string())),
                     "n": pa.array(list(found.values()), pa.int64())})
    return spark.createDataFrame(rows), total
