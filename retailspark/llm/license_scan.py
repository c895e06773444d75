"""License scans by diagonal voting, with DataFrame functions only.

Templates are short license phrases and the opening sentences of common license
notices.  All rolling word k-grams of a text are joined with the k-grams of the
templates.  A hit votes for the diagonal ``position in text - position in
template``: the words of a true copy all vote for the same one, and a word more
or less only moves the rest to a neighbouring diagonal.  Neighbouring diagonals
of a notice are merged, and a span counts once enough of its template voted.
A phrase counts only where every one of its words stands in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailspark.llm.stored import stored
from retailspark.sources.tables import read_table

#: What stands between words, once letters are small: ASCII other than a-z and 0-9.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrase and label: found where the phrase's words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening sentence of a license notice and label: found also with small edits.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
PHRASE_GRAM, NOTICE_GRAM = 2, 4
#: Diagonals of a notice this close to each other belong to one copy.
DRIFT = 4
#: Share of a notice's k-grams that must be found.
COVERED = 0.5


def words_of(text: Column) -> Column:
    """Lower-case words.  Other letters than A-Z may change case too, which no template has."""
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def grams(hashes: str, k: int) -> Column:
    """Hash of the ``k`` words from every position on; shorter at the end, which matches nothing."""
    return F.transform(hashes, lambda h, i: F.xxhash64(F.lit(k), h, *[F.get(hashes, i + j) for j in range(1, k)]))


def template_grams(spark: SparkSession) -> DataFrame:
    """``gram``, ``template``, ``label``, ``kind``, ``at``, ``wanted``: one row
    per k-gram of a template, and one for the mark that ends every text."""
    parts = []
    for kind, k, templates in (("phrase", PHRASE_GRAM, PHRASES), ("notice", NOTICE_GRAM, NOTICES)):
        rows = F.array(*[F.struct(F.lit(t).alias("template"), F.lit(label).alias("label")) for t, label in templates.items()])
        parts.append(
            spark.range(1).select(F.inline(rows))
            .withColumn("hashes", F.transform(words_of(F.col("template")), lambda w: F.xxhash64(w)))
            .withColumn("wanted", F.size("hashes") - (k - 1))
            .select("template", "label", F.lit(kind).alias("kind"), "wanted", F.posexplode(grams("hashes", k)).alias("at", "gram"))
            .filter(F.col("at") < F.col("wanted")))
    end = spark.range(1).select(F.lit("").alias("template"), F.lit(None).cast("string").alias("label"),
                                F.lit("end").alias("kind"), F.lit(0).alias("wanted"), F.lit(0).alias("at"), end_mark().alias("gram"))
    return parts[0].unionByName(parts[1]).unionByName(end)


def end_mark() -> Column:
    """Stands after the last word of every text, so texts without a hit keep a row."""
    return F.xxhash64(F.lit("end of text"))


def template_hits(docs: DataFrame) -> DataFrame:
    """All k-gram hits: ``row_key``, ``doc_id``, ``n_words``, template columns,
    ``diagonal`` and ``copies`` (of repeated rows)."""
    hashed = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"),
        F.transform(words_of(F.coalesce("text", F.lit(""))), lambda w: F.xxhash64(w)).alias("hashes"))
    rolled = hashed.select(
        "doc_id", "row_key", F.size("hashes").alias("n_words"),
        F.posexplode(F.concat(grams("hashes", PHRASE_GRAM), grams("hashes", NOTICE_GRAM), F.array(end_mark()))).alias("slot", "gram"))
    # The templates are constants of this module, a few hundred rows at any data size.
    hits = rolled.join(F.broadcast(template_grams(docs.sparkSession)), "gram")
    place = F.when(F.col("kind") == "notice", F.col("slot") - F.col("n_words")).otherwise(F.col("slot"))
    return (hits.groupBy("row_key", "doc_id", "n_words", "template", "label", "kind", "wanted", "at",
                         (place - F.col("at")).alias("diagonal"))
            .agg(F.count("*").alias("copies")))


def license_spans(hits: DataFrame) -> DataFrame:
    """Verified spans: ``row_key``, ``doc_id``, ``kind``, ``label``, ``first_word``, ``covered``."""
    votes = (hits.filter(F.col("kind") != "end")
             .groupBy("row_key", "doc_id", "template", "label", "kind", "wanted", "diagonal").agg(F.count("*").alias("votes")))
    by_diagonal = Window.partitionBy("row_key", "doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DRIFT, F.lit(True))
    opens = ((F.col("kind") == "phrase") | apart).cast("int")
    return (votes.withColumn("opens", opens).withColumn("span", F.sum("opens").over(by_diagonal))
            .groupBy("row_key", "doc_id", "template", "label", "kind", "wanted", "span")
            .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("first_word"))
            .withColumn("covered", F.least(F.col("votes") / F.col("wanted"), F.lit(1.0)))
            .filter(F.col("covered") >= F.when(F.col("kind") == "phrase", 1.0).otherwise(COVERED))
            .select("row_key", "doc_id", "kind", "label", "first_word", "covered"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in every row of ``docs`` (``doc_id``, ``text``).

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for
    the phrases; ``labels`` with those of notices too; ``score``, the covered
    share of the best template.  Null and empty texts have no words, no labels
    and score 0.  Repeated rows stay repeated.
    """
    hits = stored(template_hits(docs))
    spans = license_spans(hits)
    ends = hits.filter(F.col("kind") == "end").select(
        "row_key", "doc_id", F.col("n_words").cast("long").alias("n_words"), F.lit("end").alias("kind"), "copies")
    base = F.col("kind") == "phrase"

    def joined(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    rows = (ends.unionByName(spans, allowMissingColumns=True).groupBy("row_key", "doc_id")
            .agg(F.max("copies").alias("copies"), F.max("n_words").alias("n_words"), F.count_if(base).alias("n_base"),
                 F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
                 F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
                 joined(base).alias("base_labels"), joined(F.col("label").isNotNull()).alias("labels"),
                 F.coalesce(F.max("covered"), F.lit(0.0)).alias("score")))
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License mentions in every document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
