"""Chat formatting from every participant's point of view, with DataFrame functions only.

A dialogue between several speakers teaches a model more than one voice.  For
every participant the dialogue is rendered with that speaker as the assistant
and all others as named users; the loss mask covers what the assistant says.
System turns set the scene: they stay system turns in every rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailspark.llm.source_mixing import _numbered
from retailspark.llm.stored import stored
from retailspark.sources.tables import read_table

#: Longer dialogues are rendered in consecutive parts of this many turns.
PART_TURNS = 64
SYSTEM = "system"
UNNAMED = "unnamed"


def dialogue_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turn``, a struct that sorts in the order of the dialogue."""
    speaker = F.coalesce(F.nullif(F.regexp_replace(F.trim("role"), r"\s+", "_"), F.lit("")), F.lit(UNNAMED))
    said = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    return turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("unplaced"), F.col("turn").cast("long").alias("turn"),
        speaker.alias("speaker"), said.alias("said")).alias("turn"))


def header(name: Column, speaker: Column) -> Column:
    """Start of a turn of ``name`` as seen by ``speaker``."""
    return (F.when(name == speaker, F.lit("<|im_start|>assistant\n")).when(name == SYSTEM, F.lit("<|im_start|>system\n"))
            .otherwise(F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n"))))


def body(turn: Column) -> Column:
    return F.concat(turn["said"], F.lit("<|im_end|>\n"))


def gathered(turns: DataFrame) -> DataFrame:
    """One row per dialogue part with its ordered ``turns``."""
    return turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def long_dialogue_parts(turns: DataFrame) -> DataFrame:
    """Parts of ``PART_TURNS`` turns each, once for every participant of the whole dialogue.

    Turns are numbered by a parallel sort, so no task holds a dialogue.  What a
    part needs to know of earlier ones, its offset and the system turns, comes
    from the lengths and names in them.
    """
    # The row id lets the sort deal out a turn that is repeated without end.
    ordered = _numbered(turns.withColumn("row", F.monotonically_increasing_id()).orderBy("conv_id", "turn", "row").drop("row"))
    first = ordered.groupBy(F.col("conv_id").alias("id")).agg(F.min("place").alias("first"))
    part = F.floor((F.col("place") - F.col("first")) / PART_TURNS)
    parts = stored(gathered(ordered.join(first, F.col("conv_id").eqNullSafe(F.col("id"))).withColumn("part", part)))

    system = F.filter("turns", lambda t: t["speaker"] == SYSTEM)
    outline = parts.select(
        F.col("conv_id").alias("id"), F.col("part").alias("at"), F.transform("turns", lambda t: t["speaker"]).alias("names"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + F.length(body(t))).alias("said"),
        F.nullif(F.array_join(F.transform(system, lambda t: F.concat(F.lit("<|im_start|>system\n"), body(t))), ""), F.lit("")).alias("scene"))
    voices = (outline.select(F.col("id").alias("conv_id"), F.explode("names").alias("speaker"))
              .filter(F.col("speaker") != SYSTEM).distinct())
    size = F.aggregate("names", F.col("said"), lambda n, name: n + F.length(header(name, F.col("speaker"))))
    earlier = Window.partitionBy("id", "speaker").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    seen = (outline.join(voices, F.col("id").eqNullSafe(F.col("conv_id"))).select("id", "at", "speaker", "scene", size.alias("size"))
            .select("id", "at", "speaker", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"),
                    F.array_join(F.collect_list("scene").over(earlier), "").alias("system")))
    return (parts.join(seen, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("part") == F.col("at")))
            .select("conv_id", "part", "turns", "speaker", "start", "system"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render every dialogue of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``) once for each participant.

    One row per dialogue part and participant of the dialogue: ``conv_id``,
    ``part``, ``speaker``, ``start``, ``system``, ``n_turns``, ``text`` and
    ``learned``, the spans of ``text`` (code points, end exclusive) that count for
    the loss: the speaker's words and the end mark after them.  The texts of a
    speaker's parts join to the full rendering, in which a part begins at
    ``start``; ``system`` holds the system turns of earlier parts, to be put before
    a part that is used alone.  Dialogues of up to ``PART_TURNS`` turns are one part.

    Null texts are empty turns, null or blank roles speak as ``unnamed``, turns
    without a number come last, turns of equal number are ordered by speaker and
    text, repeated rows are repeated turns, and rows with a null ``conv_id`` form
    one dialogue.  Control marks inside a text are defused with blanks.
    """
    rows = dialogue_turns(turns)
    long = stored(rows.groupBy(F.col("conv_id").alias("id")).count().filter(F.col("count") > PART_TURNS).select("id"))
    is_long = F.col("conv_id").eqNullSafe(F.col("id"))
    short = gathered(rows.join(long, is_long, "left_anti").withColumn("part", F.lit(0).cast("long"))).select(
        "conv_id", "part", "turns", F.explode(F.array_distinct(F.transform("turns", lambda t: t["speaker"]))).alias("speaker"),
        F.lit(0).cast("long").alias("start"), F.lit("").alias("system")).filter(F.col("speaker") != SYSTEM)
    seen = short
    if not long.isEmpty():
        seen = short.unionByName(long_dialogue_parts(rows.join(long, is_long, "left_semi")))

    def piece(turn: Column) -> Column:
        return F.struct(header(turn["speaker"], F.col("speaker")).alias("header"), body(turn).alias("body"),
                        (turn["speaker"] == F.col("speaker")).alias("own"))

    pieces = seen.withColumn("pieces", F.transform("turns", piece))
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def advance(done: Column, p: Column) -> Column:
        start = done["end"] + F.length(p["header"])
        end = start + F.length(p["body"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("end"), F.when(p["own"], F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    return pieces.select(
        "conv_id", "part", "speaker", "start", "system", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"])), "").alias("text"),
        F.aggregate("pieces", nothing, advance, lambda done: done["spans"]).alias("learned"))


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored conversation from every participant's point of view."""
    return rotate_perspectives(read_table(spark, sf_dir, "conversations"))
