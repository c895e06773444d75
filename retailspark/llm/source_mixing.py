"""Mix document sources to target weights with balanced sampling.

Every source gets a target number of words.  The ratio of target to size says
how often each of its documents is taken: whole copies first, then the fraction
that remains is an inclusion probability.  The cube method turns fractions into
zeros and ones: it moves the probabilities of a few documents at a time along a
direction in which neither the number of words nor the number of documents
changes, until one of them is settled.

The flight runs in parallel blocks of a source.  A block leaves about a dozen
documents open, so each level shrinks the open ones by a factor of hundreds, and the last level leaves a landing problem of about a dozen documents
per source.  Blocks treat long documents first, which leaves short ones open.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.stored import stored
from retailspark.sources.tables import read_table

#: Weights by position of the source in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MAX_COPIES = 3
BLOCK_DOCS = 4096
LANDING_DOCS = 12
WORD = r"[^\x20\x09-\x0D]+"
OPEN = 1e-9


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``target`` from one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total of all sizes.  A target stops at ``max_copies`` times its source's
    size; what is left over goes to the other sources by weight, again and again
    until no target is above its stop.
    """
    order = sizes.select("source").orderBy(F.col("source").asc_nulls_last())
    ranked = _numbered(order).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")))
    table = stored(sizes.join(ranked, sizes.source.eqNullSafe(ranked.source)).select(
        sizes.source, "source_size", "weight", (F.col("source_size") * float(max_copies)).alias("stop")))
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("stop") <= F.col("weight") * F.lit(level)
        rest = table.agg(F.sum(F.when(full, F.col("stop")).otherwise(0.0)),
                         F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not rest[1]:
            break
        higher = (total - rest[0]) / rest[1]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return table.select("source", "source_size", F.least("stop", F.col("weight") * F.lit(level)).alias("target"))


def _numbered(ordered: DataFrame) -> DataFrame:
    """Consecutive numbers from 0 for the rows of a sorted frame, in parallel."""
    marked = stored(ordered.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    starts, before = [], 0
    for p, n in sorted(marked.groupBy(part.alias("p")).count().collect()):
        starts += [F.lit(p), F.lit(before)]
        before += n
    if not starts:
        return marked.withColumn("place", F.col("at")).drop("at")
    offset = F.element_at(F.create_map(*starts), part)
    return marked.withColumn("place", offset + F.col("at").bitwiseAND((1 << 33) - 1)).drop("at")


def flight(prob: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Settle probabilities until at most two are strictly between 0 and 1.

    Every step moves three open documents so that the sums of probabilities and
    of probability-weighted words stay as they are.
    """
    prob = prob.copy()
    hold: list[int] = []
    for i in range(len(prob)):
        if OPEN < prob[i] < 1 - OPEN:
            hold.append(i)
        if len(hold) == 3:
            a, b, c = hold
            move = (words[b] - words[c], words[c] - words[a], words[a] - words[b])
            if not any(move):
                move = (1.0, -1.0, 0.0)
            room = [((1 - prob[k]) / m if m > 0 else prob[k] / -m) for k, m in zip(hold, move) if m]
            length = min(room)
            for k, m in zip(hold, move):
                prob[k] += length * m
                if prob[k] < OPEN:
                    prob[k] = 0.0
                elif prob[k] > 1 - OPEN:
                    prob[k] = 1.0
            hold = [k for k in hold if 0 < prob[k] < 1]
    return prob


def settle_long(prob: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Settle documents that hold over a fiftieth of all words beforehand.

    Small moves of others cannot balance them later.  They are picked by
    systematic sampling, and the other probabilities shrink or grow by one
    factor so that the expected number of words stays.
    """
    prob = prob.copy()
    open_ = (prob > OPEN) & (prob < 1 - OPEN)
    long = np.flatnonzero(open_ & (words > words.sum() / 50))
    rest = open_ & (words <= words.sum() / 50)
    if not len(long):
        return prob
    steps = np.floor(np.concatenate(([0.0], np.cumsum(prob[long]))) + 0.5)
    taken = np.diff(steps)
    change = float((taken - prob[long]) @ words[long])
    room = float(prob[rest] @ words[rest]) if change > 0 else float((1 - prob[rest]) @ words[rest])
    if abs(change) >= room / 2:
        return prob
    prob[long] = taken
    if change > 0:
        prob[rest] *= 1 - change / room
    else:
        prob[rest] = 1 - (1 - prob[rest]) * (1 + change / room)
    return prob


def flight_with_reserve(prob: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A flight that leaves out a dozen documents of evenly spread, not extreme lengths, so
    that the next level has short and long ones to balance with."""
    prob = settle_long(prob, words) if len(prob) > LANDING_DOCS else prob.copy()
    kept = np.unique(np.linspace(len(prob) // 8, len(prob) - 1, min(LANDING_DOCS, len(prob))).astype(int))
    flown = np.setdiff1d(np.arange(len(prob)), kept)
    prob[flown] = flight(prob[flown], words[flown])
    return prob


def land(prob: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Settle a whole source whose open documents fit in one block.

    The documents that the flight leaves open make the landing problem: of all
    ways to take or leave them, the one that keeps the number of words best is
    chosen, and among equals the one that keeps the number of documents best.
    """
    prob = flight_with_reserve(prob, words)
    still = np.flatnonzero((prob > 0) & (prob < 1))
    ways = np.arange(1 << len(still))[:, None] >> np.arange(len(still)) & 1
    off_words = np.abs(ways @ words[still] - prob[still] @ words[still])
    off_docs = np.abs(ways.sum(1) - prob[still].sum())
    prob[still] = ways[np.lexsort((off_docs, np.round(off_words, 6)))[0]]
    return prob


def balanced_sample(docs: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Settle the column ``prob`` of ``docs`` (``source``, ``doc_id``, ``size``,
    ``prob``) to 0 or 1, keeping each source's expected words and documents.

    Rows are dealt to blocks by a hash, so a source of any size is split.
    Repeated rows are separate documents of equal standing.
    """
    names = ["source", "doc_id", "size", "prob"]
    rows = docs.select(*names)
    schema = rows.schema
    settled = (F.col("prob") <= OPEN) | (F.col("prob") >= 1 - OPEN)
    done = [rows.filter(settled)]
    rows = rows.filter(~settled)
    largest = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    level = 0
    while largest:
        blocks = math.ceil(largest / block_docs)
        last = blocks == 1

        def settle(part: pd.DataFrame, last: bool = last) -> pd.DataFrame:
            part = part.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
            move = land if last else flight_with_reserve
            return part.assign(prob=move(part["prob"].to_numpy(float), part["size"].to_numpy(float)))[names]

        # A hash of the id alone would put all copies of a repeated id in one block.
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.lit(blocks))
        flown = stored(rows.withColumn("block", block).groupBy("source", "block")
                            .applyInPandas(lambda part: settle(part), schema))
        if last:
            done.append(flown)
            break
        done.append(flown.filter(settled))
        rows = flown.filter(~settled)
        largest = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        level += 1
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How many words the mix takes of every document.

    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of the
    source) and ``copies``.  Null and empty texts have no words; a null source is
    a source of its own; sources without words have target 0.  An empty table
    gives an empty mix.
    """
    sized = stored(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        word_count("text").alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = stored(targets.withColumn("ratio", ratio).withColumn("whole", F.floor("ratio")))
    rated = sized.alias("d").join(known.alias("t"), F.expr("d.source <=> t.source")).select("d.*", (F.col("ratio") - F.col("whole")).alias("prob"))
    drawn = balanced_sample(rated)
    return drawn.alias("d").join(known.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.doc_id", "d.source", "d.size", "t.source_size", "t.target",
        (F.col("whole") + F.round("prob")).cast("int").alias("copies"))


def mixed(docs: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Rows of ``docs`` as often as the mix takes them, with all their columns.

    Rows that agree in id, source and size share their copies evenly, rounded up.
    """
    taken = (mix_sources(docs, weights, max_copies).groupBy("doc_id", "source", "size")
             .agg(F.ceil(F.sum("copies") / F.count("*")).cast("int").alias("copies")).filter("copies > 0"))
    same = F.expr("CAST(d.doc_id AS BIGINT) <=> t.doc_id AND CAST(d.source AS STRING) <=> t.source") & (
        word_count("d.text") == F.col("t.size"))
    return (docs.alias("d").join(taken.alias("t"), same)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("t.copies")))).select("d.*"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken of every document in the mix of all sources."""
    mix = mix_sources(read_table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
