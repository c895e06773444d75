"""Language identification by nearest centroid.

A text becomes a vector of hashed letter bigrams and trigrams, weighted by
TF-IDF and normalised.  Every language has a few centroids, found by clustering
its training vectors, and a text takes the language of the centroid with the
highest cosine.  A text that lies further from every centroid than texts of its
length do is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.arrow import keep_rows, map_rows
from retailspark.llm.folds import held_out, sampled, training_rows
from retailspark.llm.stored import stored
from retailspark.sources.tables import read_table

BUCKETS = 1 << 13
#: Training sample over all languages together, in documents; each language gets an equal share.
SAMPLE_DOCS = 4000
CENTROIDS = 3
UNDETERMINED = "und"
PIECE_CHARS = 1 << 18
#: Sizes of the draws, in letter groups, that stand for short texts.
SHORT_GRAMS = (4, 8, 16, 32, 64, 128)
FLOOR_PART = 3
#: Tasks that share the training sample, whatever the size of the table.
FIT_TASKS = 16


@cache
def letter_table() -> np.ndarray:
    """Lower-case code of every letter, 0 for everything else."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        ch = chr(code)
        if ch.isalpha():
            low = ch.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def gram_counts(text: str | None) -> np.ndarray | None:
    """Hashed bigram and trigram counts of the whole text; ``None`` without a letter.

    Long texts are counted piece by piece, so memory does not grow with them.
    """
    if not text:
        return None
    total, lettered = None, False
    for at in range(0, len(text), PIECE_CHARS):
        piece = (" " if at == 0 else "") + text[max(at - 2, 0):at + PIECE_CHARS] + " "
        codes = letter_table()[np.frombuffer(piece.encode("utf-32-le"), np.uint32)]
        lettered = lettered or bool(codes.any())
        two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
        two, three = two[two != 0], three[two[:-1] != 0]
        mixed = np.concatenate((two * np.uint32(0xC2B2AE35), three * np.uint32(0x27D4EB2F)))
        counts = np.bincount(mixed >> np.uint32(32 - 13), minlength=BUCKETS)
        total = counts if total is None else total + counts
    return total if lettered else None


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floor: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        v = np.log1p(counts.astype(np.float32)) * self.idf
        norm = np.sqrt(v @ v)
        return v / norm if norm else v

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine, and whether the text is rejected."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, True
        cosine = self.centroids @ self.vector(counts)
        best = int(cosine.argmax())
        score = float(min(max(cosine[best], 0.0), 1.0))
        return self.languages[best], score, bool(score < self.floor[length_band(counts)])


def length_band(counts: np.ndarray) -> int:
    return int(counts.sum()).bit_length()


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spaced starting vectors."""
    k = min(k, len(vectors))
    centres = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        for c in range(k):
            members = vectors[nearest == c]
            if len(members):
                mean = members.sum(0)
                centres[c] = mean / max(float(np.sqrt(mean @ mean)), 1e-9)
    return centres


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit on a hash sample of at most about ``sample_docs`` rows of ``docs``
    (columns ``doc_id``, ``text``, ``lang``), the same share for each language.

    Each language is clustered in its own task; only document frequencies,
    centroids and rejection floors reach the driver.  Rows with a null language
    or no letter teach nothing.  Without any training row the model knows no
    language and rejects every text.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")

    def count():
        def step(lang, text):
            counts = [gram_counts(t) for t in text]
            keep = [i for i, c in enumerate(counts) if c is not None]
            return {"lang": [lang[i] for i in keep],
                    "counts": [np.minimum(counts[i], 65535).astype(np.uint16).tobytes() for i in keep]}
        return step

    sample = stored(map_rows(sampled(known, "lang", sample_docs).select("lang", "text"), count,
                             "lang string, counts binary").repartition(FIT_TASKS))
    model = LanguageModel(_idf(sample), np.zeros((0, BUCKETS), np.float32), [], np.zeros(64, np.float32))

    def centres(rows: pa.Table) -> pa.Table:
        counts = sorted(c.as_py() for c in rows.column("counts"))
        found = cluster(np.stack([model.vector(np.frombuffer(c, np.uint16)) for c in counts]), CENTROIDS)
        return pa.table({"lang": [rows.column("lang")[0].as_py()] * len(found), "centroid": [c.tobytes() for c in found]})

    found = sample.groupBy("lang").applyInArrow(centres, "lang string, centroid binary").collect()
    if found:
        found.sort(key=lambda r: (r.lang, bytes(r.centroid)))
        model.languages = [r.lang for r in found]
        model.centroids = np.stack([np.frombuffer(r.centroid, np.float32) for r in found])
        model.floor = _floors(sample, model)
    return model


def _idf(sample: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket, summed up task by task."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, seen = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            docs += batch.num_rows
            for counts in batch.column(0).to_pylist():
                seen += np.frombuffer(counts, np.uint16) > 0
        yield pa.RecordBatch.from_pydict({"docs": [docs], "seen": [seen.tobytes()]})

    parts = sample.select("counts").mapInArrow(add_up, "docs long, seen binary").collect()
    seen = sum((np.frombuffer(p.seen, np.int64) for p in parts), np.zeros(BUCKETS, np.int64))
    return np.log((1 + sum(p.docs for p in parts)) / (1 + seen)).astype(np.float32) + 1


def _floors(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Cosine that a text of each length must reach.

    It is a third of what 99% of the training texts of that length reach, and never
    higher than the floor of longer texts.  Short lengths are judged on letter
    groups drawn from the training texts.
    """
    def make():
        def step(packed):
            bands, cosines = [], []
            for c in packed:
                counts = np.frombuffer(c, np.uint16).astype(np.int64)
                total = int(counts.sum())
                draw = np.random.default_rng(zlib.crc32(c))
                for shown in [counts, *(draw.multinomial(n, counts / total) for n in SHORT_GRAMS if n < total)]:
                    bands.append(length_band(shown))
                    cosines.append(float((model.centroids @ model.vector(shown)).max()))
            return {"band": bands, "cosine": cosines}
        return step

    lowest = {r.band: r.low for r in map_rows(sample.select("counts"), make, "band int, cosine double")
              .groupBy("band").agg(F.percentile("cosine", F.lit(0.01)).alias("low")).collect()}
    floor, low = np.zeros(64, np.float32), lowest[max(lowest)] / 2
    for band in range(63, -1, -1):
        low = min(low, lowest.get(band, np.inf) / FLOOR_PART)
        floor[band] = low
    return floor


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine) and ``rejected`` per row.

    Null texts and texts without a letter are ``und`` with score 0, and
    rejected.  Only the text decides; repeated rows get equal answers.
    """
    def make():
        def step(doc_id, text):
            found = [model.predict(t) for t in text]
            return {"doc_id": doc_id, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found],
                    "rejected": [f[2] for f in found]}
        return step

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make,
                    "doc_id long, lang_pred string, score double, rejected boolean")


def known_language_only(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows of ``docs`` whose text is not rejected, with all their columns."""
    return keep_rows(docs, lambda: lambda text: [not model.predict(t)[2] for t in text], "text")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two folds of three."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(training_rows(docs))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")

