"""How five document filters interact, in every order they could run in.

Each document gets a mask of the filters it fails.  Four of them judge a text by
itself.  The fifth drops a text that a smaller id already has, which is found with
radix tries: a trie holds whole texts, branches where they part, and keeps the
smallest id where a text ends.

Every batch of documents goes through a trie of its own first, so that a large
group of copies shrinks to one text a batch.  The remaining texts are dealt out by
ranges of their beginnings.  Spark draws the range borders from the texts
themselves: where many begin alike, the borders differ in later letters, and texts
with the same long beginning are dealt out by their hash.  Only masks are counted
from there on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.stored import stored
from retailspark.sources.tables import read_table

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, MARKUP, DUPLICATE = (1 << i for i in range(5))
MIN_WORDS = 100
#: Letters of a text's beginning that range borders look at.
PREFIX = 64
#: A trie is emptied between two texts once it holds so many characters.
TRIE_CHARS = 32_000_000
UPPER = bytes(range(0x41, 0x5B))
SYMBOLS = b"#$%&*|"


def own_faults(text: str) -> int:
    """Mask of the filters that a text fails by itself.

    A: fewer than 100 words.  B: fewer than 80% of the words are distinct.
    C: over 10% of the characters are A-Z.  D: it holds one of ``#$%&*|``.
    Words are split at ASCII white space.
    """
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    mask = SHORT if len(words) < MIN_WORDS else 0
    mask |= REPETITIVE if 100 * len(set(words)) < 80 * len(words) else 0
    mask |= CAPITALS if 100 * (len(data) - len(data.translate(None, UPPER))) > 10 * len(text) else 0
    return mask | (MARKUP if len(data.translate(None, SYMBOLS)) < len(data) else 0)


class Node:
    """Branch of a trie: the letters that lead here, and the smallest id that ends here."""

    __slots__ = ("branches", "letters", "smallest")

    def __init__(self, letters: str):
        self.letters, self.branches, self.smallest = letters, {}, None


class Trie:
    """Whole texts in a compressed trie."""

    def __init__(self):
        self.root, self.chars = Node(""), 0

    def add(self, text: str, doc_id: int) -> Node:
        """Enter a text and return the node at its end."""
        node, at = self.root, 0
        while at < len(text):
            branch = node.branches.get(text[at])
            if branch is None:
                branch = node.branches[text[at]] = Node(text[at:])
                self.chars += len(branch.letters)
            elif not text.startswith(branch.letters, at):
                branch = self._parted(node, branch, shared_letters(branch.letters, text, at))
            node, at = branch, at + len(branch.letters)
        if node.smallest is None or doc_id < node.smallest:
            node.smallest = doc_id
        return node

    @staticmethod
    def _parted(node: Node, branch: Node, size: int) -> Node:
        """Cut ``branch`` after ``size`` letters; returns the new upper part."""
        upper = node.branches[branch.letters[0]] = Node(branch.letters[:size])
        branch.letters = branch.letters[size:]
        upper.branches[branch.letters[0]] = branch
        return upper


def shared_letters(letters: str, text: str, at: int) -> int:
    """Length of the common beginning of ``letters`` and ``text[at:]``."""
    low, high = 0, min(len(letters), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(letters[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def repeats(ids: list[int | None], texts: list[str], trie: Trie) -> list[bool]:
    """Whether a smaller id of the list has the same text, for every text."""
    ends = [None if i is None else trie.add(t, i) for i, t in zip(ids, texts)]
    return [end is not None and end.smallest < i for i, end in zip(ids, ends)]


def fault_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` of failed filters for every row of ``docs``
    (``doc_id``, ``text``, ``lang``).

    A null text counts as an empty one, a null ``lang`` as an empty string.  Rows
    with a null ``doc_id`` repeat nothing and are repeated by nothing; rows with
    equal ids do not make each other repeats.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, part, text = (c.to_pylist() for c in batch.columns)
            again = repeats(doc_id, text, Trie())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_id, pa.int64()), "part": pa.array(part, pa.string()),
                "mask": pa.array([own_faults(t) | (DUPLICATE if a else 0) for t, a in zip(text, again)], pa.int32()),
                "text": pa.array([None if a or i is None else t for i, t, a in zip(doc_id, text, again)], pa.string())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, rows, last = Trie(), [], None

        def judged() -> pa.RecordBatch:
            again = [end.smallest < i for i, _, _, end in rows]
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array([r[0] for r in rows], pa.int64()), "part": pa.array([r[1] for r in rows], pa.string()),
                "mask": pa.array([r[2] | (DUPLICATE if a else 0) for r, a in zip(rows, again)], pa.int32())})

        for batch in batches:
            for doc_id, part, mask, text, key in zip(*(c.to_pylist() for c in batch.columns)):
                if trie.chars > TRIE_CHARS and key != last:
                    yield judged()
                    trie, rows = Trie(), []
                rows.append((doc_id, part, mask, trie.add(text, doc_id)))
                last = key
        yield judged()

    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    first = stored(whole.mapInArrow(judge, "doc_id long, part string, mask int, text string"))
    open_ = first.filter("text IS NOT NULL").withColumn("key", F.xxhash64("text"))
    border = [F.substring("text", 1, PREFIX), F.col("key")]
    ranged = open_.repartitionByRange(*border).sortWithinPartitions(*border)
    return (ranged.select("doc_id", "part", "mask", "text", "key").mapInArrow(compare, "doc_id long, part string, mask int")
            .unionByName(first.filter("text IS NULL").drop("text")))


def outcomes(spark: SparkSession) -> DataFrame:
    """What every step of every order does with a document of each mask: 120
    orders, 5 steps and 32 masks."""
    rows = []
    for order in map("".join, permutations(FILTERS)):
        for step in range(1, 6):
            bits = [1 << FILTERS.index(f) for f in order[:step]]
            own, earlier = bits[-1], sum(bits[:-1])
            for mask in range(32):
                fails, gone = bool(mask & own), bool(mask & earlier)
                # Over all orders, the filters that a document fails remove it equally often.
                rows.append((mask, order, step, int(not fails and not gone), int(fails and not gone), int(fails and gone),
                             int(mask == own), 120 // mask.bit_count() if fails else 0))
    return spark.createDataFrame(rows, "mask int, filter_order string, step int, kept long, removed long, redundant long, "
                                       "unique_fails long, share long")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of kept, removed, redundant and lost documents per ``part``
    (language), order and step, see ``outcomes``.

    ``labels`` holds ``doc_id``, ``quality`` and ``toxic``; documents without a
    label count as neither good nor toxic.  ``shapley`` is what the step's filter
    removes over all orders together.  An empty table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counts = (fault_masks(docs).join(marks, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return (counts.join(F.broadcast(outcomes(docs.sparkSession)), "mask").groupBy("part", "filter_order", "step")
            .agg(*(F.sum(F.col("n") * F.col(c)).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")),
                 F.sum(F.col("good") * F.col("removed")).alias("good_lost"),
                 F.sum(F.col("toxic") * F.col("removed")).alias("toxic_lost"),
                 F.sum(F.col("n") * F.col("share")).alias("shapley")))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interaction of the five filters over all documents, by language."""
    return filter_interactions(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
