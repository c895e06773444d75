"""Exact quantiles of columns of any size.

Rows are counted per distinct value, and the values are dealt out by range.  The
row count of every range says in which one a wanted rank lies, so only those are
opened.  No task ever holds all values of a column.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailspark.session import stored


def exact_quantiles(df: DataFrame, cols: list[str], qs: list[float]) -> dict[str, list[float | None]]:
    """The quantiles ``qs`` of every column in ``cols``, interpolated between the
    two nearest rows as SQL's ``percentile`` does.

    Nulls do not count; a column without values has null quantiles.  Two numbers
    per range reach the driver, and two rows per quantile.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x")) for i, c in enumerate(cols)])
    counts = (df.select(F.explode(pairs).alias("p")).select("p.*").filter("x IS NOT NULL")
              .groupBy("i", "x").agg(F.count("*").alias("n")))
    ranged = stored(counts.repartitionByRange("i", "x").withColumn("part", F.spark_partition_id()))
    sizes = {}
    for r in ranged.groupBy("i", "part").agg(F.sum("n").alias("n")).orderBy("i", "part").collect():
        sizes.setdefault(r["i"], []).append((r["part"], r["n"]))

    wanted = []
    for i, parts in sizes.items():
        ends = list(accumulate(n for _, n in parts))
        for q in qs:
            for rank in {math.floor(q * (ends[-1] - 1)), math.ceil(q * (ends[-1] - 1))}:
                at = bisect_right(ends, rank)
                wanted.append((i, parts[at][0], rank, rank - (ends[at - 1] if at else 0)))
    if not wanted:
        return {c: [None] * len(qs) for c in cols}
    ranks = F.broadcast(df.sparkSession.createDataFrame(sorted(set(wanted)), "i int, part int, rank long, place long"))
    opened = ranged.join(ranks.select("i", "part").distinct(), ["i", "part"], "left_semi")
    running = opened.withColumn("end", F.sum("n").over(Window.partitionBy("i", "part").orderBy("x")))
    found = {(r["i"], r["rank"]): r["x"] for r in running.join(ranks, ["i", "part"])
             .filter((F.col("place") < F.col("end")) & (F.col("place") >= F.col("end") - F.col("n"))).collect()}

    def quantile(i: int, q: float) -> float:
        position = q * (sum(n for _, n in sizes[i]) - 1)
        low, high = math.floor(position), math.ceil(position)
        if low == high or found[i, low] == found[i, high]:
            return found[i, low]
        return (high - position) * found[i, low] + (position - low) * found[i, high]

    return {c: [quantile(i, q) if i in sizes else None for q in qs] for i, c in enumerate(cols)}
