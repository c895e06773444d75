"""Codec, fingerprints, licenses and near duplicates against plain computations."""

import hashlib
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from retailspark.llm import fingerprints, jaccard_join, license_scan, sentencepiece_codec
from retailspark.llm.components import components


@pytest.fixture(scope="module")
def model_path():
    return sentencepiece_codec.default_model()


def test_codec_equals_the_library(model_path):
    ours, library = sentencepiece_codec.PieceCodec(model_path), sentencepiece.SentencePieceProcessor(model_file=model_path)
    draw = random.Random(3)
    parts = ["the", "ing", " ", "  ", "▁", "\n", "\t", "é", "日本", "🎉", "a", "<s>", "<0x0A>", "\x00", "22", ".", "...", "\r", "=="]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        ids = ours.encode(text)
        assert ids == [*library.encode(text), library.eos_id()]
        assert ours.decode(ids) == library.decode(ids)


def test_round_trip_of_odd_rows(spark, odd_documents, no_documents, model_path):
    encoded = sentencepiece_codec.encode_documents(odd_documents, model_path)
    back = Counter((r.doc_id, r.text) for r in sentencepiece_codec.decode_documents(encoded, model_path).collect())
    assert back == Counter((r.doc_id, r.text or "") for r in odd_documents.collect())
    assert sentencepiece_codec.round_trip_digests(no_documents, model_path).count() == 0


def test_fingerprints_of_edited_texts(odd_documents, no_documents):
    got = fingerprints.compare_with_next(odd_documents, ranges=4).collect()
    docs = sorted(((r.doc_id, r.text or "") for r in odd_documents.collect()),
                  key=lambda d: (d[0] is None, -(d[0] or 0), d[1]))
    want = Counter()
    for i, (doc_id, text) in enumerate(docs):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + docs[(i + 1) % len(docs)][1][:cut]
        want[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == want
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert fingerprints.compare_with_next(no_documents).count() == 0


def test_many_slices_give_the_same_edits(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
    few, many = (fingerprints.compare_with_next(docs, ranges=n).collect() for n in (1, 200))
    assert sorted(few) == sorted(many) and len(few) == 300


def test_containment_of_unequal_texts():
    part = " ".join(f"word{i}" for i in range(3000))
    whole = part + " " + " ".join(f"other{i}" for i in range(9000))
    a, b = fingerprints.sketch(part), fingerprints.sketch(whole)
    assert fingerprints.containment(a, b) > 0.98
    assert abs(fingerprints.containment(b, a) - len(part) / len(whole)) < 0.05


def test_license_phrases_and_notices(spark):
    notice = next(iter(license_scan.NOTICES))
    rows = [(1, "MIT License. See the mit-license!"), (2, "GNU General Public License and Apache License, CC BY 4.0"),
            (3, "the gnu general license"), (4, None), (5, ""), (5, ""), (6, notice.replace("free of charge", "gratis"))]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 0, 4, "mit")
    assert got[2].base_labels == "apache,cc-by,gpl"
    assert (got[3].n_base, got[3].labels, got[3].first_word) == (0, "", None)
    assert (got[4].n_words, got[5].n_words, got[4].score) == (0, 0, 0.0)
    assert (got[6].base_labels, got[6].labels) == ("", "mit")


def test_license_scan_keeps_every_row(odd_documents, no_documents):
    got = license_scan.scan_licenses(odd_documents)
    assert Counter(r.doc_id for r in got.collect()) == Counter(r.doc_id for r in odd_documents.collect())
    assert license_scan.scan_licenses(no_documents).count() == 0


def groups_by_brute_force(docs):
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {r: min((docs[i][0] for i in range(len(docs)) if root[i] == r and docs[i][0] is not None), default=None) for r in set(root)}
    return Counter((d[0], len(s), smallest[r]) for d, s, r in zip(docs, sets, root))


def test_groups_equal_brute_force(spark, odd_documents):
    # Invented texts: chains of copies, each with a few more words changed.
    draw, docs = random.Random(5), [(r.doc_id, r.text) for r in odd_documents.collect()]
    for start in range(100, 700, 30):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randint(4, 90))]
        for i in range(draw.randint(1, 9)):
            docs.append((start + i, " ".join(words)))
            words[draw.randrange(len(words))] = f"n{draw.randrange(400)}"
    got = jaccard_join.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert Counter(tuple(r) for r in got) == groups_by_brute_force(docs)


def test_tiles_name_every_pair_once(spark):
    words = [f"w{i}" for i in range(80)]
    docs = [(n, " ".join([*words[:6 * n], "changed", *words[6 * n + 1:]])) for n in range(12)]
    classes = jaccard_join.document_sets(spark.createDataFrame(docs, "doc_id long, text string")).withColumn("node", F.col("doc_id"))
    meetings = classes.select("node", F.col("node").alias("root"), F.explode("keys").alias("key"))
    pairs = sorted((r["b"], r["a"]) for r in jaccard_join.tile_pairs(meetings, classes).collect())
    assert pairs == [(a, b) for a in range(12) for b in range(a + 1, 12)]


def test_groups_of_nothing(no_documents):
    assert jaccard_join.near_duplicate_groups(no_documents).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 400)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 500: 400}
