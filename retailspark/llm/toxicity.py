"""Toxicity scores from a small convolutional text classifier.

Every word has three hashed features: the word, its first four and its last
four letters, so unseen forms of an insult are close to the known ones.  The sum
of their embeddings runs through filters over one, two and three words, the
strongest answer of each filter over the whole text is kept (max pooling), and a
logistic layer turns these into a probability.

Three labelled texts of four train the network.  It starts from the log-odds of all
their words; then every task trains a copy on its share of the texts, and the copies
are averaged.  A threshold is chosen for each language on the other labelled texts,
and the probability is rescaled so that the threshold always lies at 0.7.  The
language is predicted from the text itself.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm import language_id
from retailspark.llm.arrow import keep_rows, map_rows
from retailspark.llm.folds import held_out, training_rows
from retailspark.llm.stored import stored
from retailspark.sources.tables import read_table

#: Texts that are worth a task of their own in training, and the most tasks.
TASK_TEXTS, TASKS = 4000, 64
#: Words whose texts a task holds at a time while it goes over them repeatedly.
HELD_WORDS = 2_000_000
#: Few texts are gone over up to six times, many once.
STEPS, PASSES = 30_000, (1, 6)
HASH_BITS = 20
DIM, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
CUT = 0.7
SURE = 0.01
CACHE_WORDS = 200_000
WORDS = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case."""
    return WORDS.findall((text or "").replace("_", " ").lower())


def word_features(word: str) -> tuple[int, int, int]:
    """Buckets of the word, its first four and its last four letters."""
    mask = (1 << HASH_BITS) - 1
    return (zlib.crc32(word.encode()) & mask, zlib.crc32(b"<" + word[:4].encode()) & mask,
            zlib.crc32(word[-4:].encode() + b">") & mask)


def text_features(text: str | None, known: dict[str, tuple[int, int, int]]) -> np.ndarray:
    """One row of three buckets per word of the whole text; ``known`` caches words."""
    words = words_of(text)
    if len(known) > CACHE_WORDS:
        known.clear()
    for word in set(words):
        if word not in known:
            known[word] = word_features(word)
    return np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int32, 3 * len(words)).reshape(-1, 3)


@dataclass
class ConvNet:
    """``embed`` has a row for every bucket seen in training; row 0 is zero."""

    buckets: np.ndarray
    embed: np.ndarray
    kernels: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: float

    def __post_init__(self) -> None:
        self.places = np.zeros(1 << HASH_BITS, np.int32)
        self.places[self.buckets] = np.arange(1, len(self.buckets) + 1)

    def rows(self, features: np.ndarray) -> np.ndarray:
        return self.places[features]

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest answer of every filter over ``words`` (padded) and its place."""
        best, place = [], []
        for width, kernel in zip(WIDTHS, self.kernels):
            n = len(words) - width + 1
            out = sum(words[o:o + n] @ kernel[o] for o in range(width))
            at = out.argmax(0)
            best.append(out[at, np.arange(FILTERS)])
            place.append(at)
        return np.concatenate(best) + self.bias, np.concatenate(place)

    def probability(self, words: np.ndarray) -> float:
        answer, _ = self.pooled(words)
        return float(1 / (1 + np.exp(-np.clip(np.maximum(answer, 0) @ self.dense + self.offset, -30, 30))))

    def table(self) -> np.ndarray:
        """All weights in rows of ``DIM``, the embeddings last."""
        small = np.concatenate([*(k.ravel() for k in self.kernels), self.bias, self.dense, [self.offset]])
        return np.concatenate((np.pad(small, (0, -len(small) % DIM)).reshape(-1, DIM), self.embed)).astype(np.float32)

    def with_table(self, table: np.ndarray) -> ConvNet:
        """The network with the weights that ``table`` gave."""
        small, embed = table[:-len(self.embed)].ravel(), table[-len(self.embed):]
        ends = np.cumsum([k.size for k in self.kernels] + [len(self.bias), len(self.dense)])
        *kernels, bias, dense, rest = np.split(small, ends)
        return ConvNet(self.buckets, embed, [k.reshape(old.shape) for k, old in zip(kernels, self.kernels)],
                       bias, dense, float(rest[0]))


def padded(words: np.ndarray) -> np.ndarray:
    edge = np.zeros((max(WIDTHS) - 1, words.shape[1]), words.dtype)
    return np.concatenate((edge, words, edge))


def untrained(buckets: np.ndarray, seen: np.ndarray, size: np.ndarray, seed: int = 7) -> ConvNet:
    """A network for ``buckets``, each in ``seen`` of the ``size`` texts of both classes.

    The first coordinate of an embedding starts at the smoothed log-odds of its
    bucket, so that max pooling looks at telling words from the first step on.
    """
    rng = np.random.default_rng(seed)
    if not len(buckets):
        buckets, seen = np.zeros(1, np.int32), np.zeros((2, 1))
    size = size[:, None]
    share = (seen + 10 * size / size.sum()) / size
    embed = np.zeros((len(buckets) + 1, DIM), np.float32)
    embed[1:, 0] = np.log(share[1] / share[0]) / 3
    net = ConvNet(buckets, embed, [rng.normal(0, 0.3, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(FILTERS * len(WIDTHS), np.float32),
                  rng.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32), 0.0)
    for kernel in net.kernels:
        kernel[:, 0] = np.abs(kernel[:, 0])
    return net


def gradient_sums(net: ConvNet) -> dict:
    return {"embed": np.full_like(net.embed, 1e-3), "bias": np.full_like(net.bias, 1e-3),
            "dense": np.full_like(net.dense, 1e-3), "kernels": [np.full_like(k, 1e-3) for k in net.kernels]}


def train(net: ConvNet, sums: dict, texts: list[np.ndarray], labels: list[int], rounds: int, rng: np.random.Generator,
          rate: float = 0.05) -> None:
    """Improve ``net`` with Adagrad, one text at a time; ``sums`` carries over to the next texts."""
    ids = [padded(net.rows(t)) for t in texts]
    for _ in range(rounds):
        for i in rng.permutation(len(ids)):
            words = net.embed[ids[i]].sum(1)
            answer, place = net.pooled(words)
            active = np.maximum(answer, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ net.dense + net.offset, -30, 30)))
            error = np.float32(p - labels[i])
            if abs(error) < SURE:  # its gradient would change next to nothing
                continue
            back = error * net.dense * (answer > 0)
            step = error * active
            sums["dense"] += step * step
            net.dense -= rate * step / np.sqrt(sums["dense"])
            net.offset -= rate * float(error)
            sums["bias"] += back * back
            net.bias -= rate * back / np.sqrt(sums["bias"])
            for w, (width, kernel, total) in enumerate(zip(WIDTHS, net.kernels, sums["kernels"])):
                part = slice(w * FILTERS, (w + 1) * FILTERS)
                at, g = place[part], back[part]
                for o in range(width):
                    grad = words[at + o].T * g
                    spread = (kernel[o] * g).T
                    total[o] += grad * grad
                    kernel[o] -= rate * grad / np.sqrt(total[o])
                    for f in np.flatnonzero(g):
                        rows = ids[i][at[f] + o]
                        rows = rows[rows > 0]
                        sums["embed"][rows] += spread[f] ** 2
                        net.embed[rows] -= rate * spread[f] / np.sqrt(sums["embed"][rows])


def best_cut(scores: np.ndarray, labels: np.ndarray, texts: np.ndarray) -> float:
    """Threshold with the highest share of right answers in both classes, in the
    middle of the widest gap where several are equally good.

    ``texts`` is the number of texts with each score and label.
    """
    s, at = np.unique(scores, return_inverse=True)
    clean, toxic = (np.concatenate(([0], np.cumsum(np.bincount(at, texts * (labels == c), len(s))))) for c in (0, 1))
    edges = np.concatenate(([0.0], s, [1.0]))
    gain = clean / max(clean[-1], 1) + 1 - toxic / max(toxic[-1], 1)
    good = np.flatnonzero(gain >= gain.max() - 1e-12)
    at = good[np.argmax(edges[good + 1] - edges[good])]
    return float(np.clip((edges[at] + edges[at + 1]) / 2, 0.02, 0.98))


@dataclass
class ToxicityModel:
    net: ConvNet | None
    languages: language_id.LanguageModel
    cut: float = 0.5
    language_cut: dict[str, float] = field(default_factory=dict)
    words: dict[str, int] = field(default_factory=dict)
    vectors: np.ndarray | None = None
    filled: int = 0

    def embedded(self, text: str | None) -> np.ndarray:
        """Embedded words of the whole text, through a bounded word cache."""
        if self.vectors is None or len(self.words) > CACHE_WORDS:
            self.words, self.vectors, self.filled = {}, np.zeros((1024, DIM), np.float32), 1
        tokens = words_of(text)
        fresh = [w for w in set(tokens) if w not in self.words]
        if fresh:
            rows = self.net.rows(np.array([word_features(w) for w in fresh], np.int32))
            known = rows.any(1)
            start, self.filled = self.filled, self.filled + int(known.sum())
            if self.filled > len(self.vectors):  # at least doubled, so that growing stays cheap
                more = np.zeros((max(self.filled, len(self.vectors)), DIM), np.float32)
                self.vectors = np.concatenate((self.vectors, more))
            self.vectors[start:self.filled] = self.net.embed[rows[known]].sum(1)
            places = np.where(known, start - 1 + np.cumsum(known), 0)
            self.words.update(zip(fresh, places.tolist()))
        return padded(self.vectors[np.fromiter(map(self.words.__getitem__, tokens), np.int64, len(tokens))])

    def score(self, text: str | None) -> float:
        if self.net is None or not WORDS.search((text or "").replace("_", " ")):
            return 0.0
        p = self.net.probability(self.embedded(text))
        cut = self.cut
        if self.language_cut:
            cut = self.language_cut.get(self.languages.predict(text)[0], cut)
        return CUT * p / cut if p < cut else CUT + (1 - CUT) * (p - cut) / (1 - cut)


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on every row of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks as 0 or 1.

    Null labels and null texts teach nothing.  If a class is missing, the model
    scores every text 0.
    """
    marks = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    # The labels grow with the documents, so they are never broadcast.
    rows = stored(docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(marks.hint("merge"), "doc_id")
                  .withColumn("kept_out", F.pmod(F.xxhash64("doc_id", F.lit("threshold")), F.lit(4)) == 3))
    languages = language_id.fit(docs)
    sizes = np.zeros((2, 2), np.int64)
    for r in rows.groupBy("kept_out", "toxic").agg(F.count("*").alias("n")).collect():
        sizes[int(r.kept_out), r.toxic] = r.n
    if not sizes.sum(0).all():
        return ToxicityModel(None, languages)
    taught = judged = rows
    if sizes.all():
        taught, judged, size = rows.filter("NOT kept_out"), rows.filter("kept_out"), sizes[0]
    else:
        size = sizes.sum(0)
    return with_thresholds(judged, fit_network(taught, size), languages)


def word_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of the texts, and in how many texts of both classes each occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, known = np.zeros((2, 1 << HASH_BITS), np.int64), {}
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                seen[toxic, np.unique(text_features(text, known))] += 1
        found = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, seen[:, found])], ["bucket", "clean", "toxic"])

    sums = (rows.select("text", "toxic").mapInArrow(count, "bucket long, clean long, toxic long")
            .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow().sort_by("bucket"))
    return sums["bucket"].to_numpy().astype(np.int32), np.array([sums["clean"].to_numpy(), sums["toxic"].to_numpy()])


def fit_network(rows: DataFrame, size: np.ndarray) -> ConvNet:
    """Train on all ``rows``, ``size`` of each class.

    Every task trains a copy of the network on its texts.  A weight becomes the mean
    of the copies that changed it, by their number of texts.
    """
    start = untrained(*word_counts(rows), size)
    total = int(size.sum())
    passes = int(np.clip(STEPS // total, *PASSES))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = start.table()
        net, rng, known, seen = start.with_table(before.copy()), np.random.default_rng(7), {}, 0
        sums, texts, labels, held = gradient_sums(net), [], [], 0
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                texts.append(text_features(text, known))
                labels.append(toxic)
                seen, held = seen + 1, held + len(texts[-1])
                if held >= HELD_WORDS:
                    train(net, sums, texts, labels, passes, rng)
                    texts, labels, held = [], [], 0
        train(net, sums, texts, labels, passes, rng)
        if seen:
            after = net.table()
            changed = np.flatnonzero((after != before).any(1))
            yield pa.RecordBatch.from_arrays([pa.array(changed), pa.array(np.full(len(changed), seen)),
                                              *map(pa.array, after[changed].T)], ["place", "n", *weights])

    weights = [f"w{i}" for i in range(DIM)]
    shares = (rows.repartition(min(TASKS, -(-total // TASK_TEXTS)), "doc_id").sortWithinPartitions("doc_id", "text")
              .select("text", "toxic"))
    means = (shares.mapInArrow(learn, ", ".join(["place long", "n long", *(f"{w} float" for w in weights)])).groupBy("place")
             .agg(*((F.sum(F.col(w) * F.col("n")) / F.sum("n")).cast("float").alias(w) for w in weights)).toArrow())
    table = start.table()
    table[means["place"].to_numpy()] = np.stack([means[w].to_numpy() for w in weights], 1)
    return start.with_table(table)


def with_thresholds(rows: DataFrame, net: ConvNet, languages: language_id.LanguageModel) -> ToxicityModel:
    """The model with thresholds from all ``rows``, overall and for each language with enough of both classes."""
    model = ToxicityModel(net, languages)

    def make():
        def step(text, toxic):
            return {"toxic": toxic, "lang": [languages.predict(t)[0] for t in text],
                    "score": [round(net.probability(model.embedded(t)), 4) for t in text]}
        return step

    found = (map_rows(rows.select("text", "toxic"), make, "toxic int, lang string, score double")
             .groupBy("lang", "score", "toxic").agg(F.count("*").alias("n")).collect())
    scores, truth, n = (np.array([r[c] for r in found]) for c in ("score", "toxic", "n"))
    spoken = np.array([r.lang for r in found], dtype=object)
    cut, language_cut = best_cut(scores, truth, n), {}
    for lang in sorted(set(spoken)):
        here = spoken == lang
        if min(n[here & (truth == c)].sum() for c in (0, 1)) >= 20:
            language_cut[lang] = best_cut(scores[here], truth[here], n[here])
    return ToxicityModel(net, languages, cut, language_cut)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` per row of ``docs``.

    Texts without a word, null ones included, score 0.  Only the text
    decides; repeated rows get equal scores.
    """
    def make():
        def step(doc_id, text):
            return {"doc_id": doc_id, "score": [model.score(t) for t in text]}
        return step

    scored = map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def civil_only(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows of ``docs`` that score below the threshold, with all their columns."""
    return keep_rows(docs, lambda: lambda text: [model.score(t) < CUT for t in text], "text")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two folds of three."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(training_rows(docs), training_rows(read_table(spark, sf_dir, "labels")))
    return score_texts(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
