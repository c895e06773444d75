"""Classifiers on held-out texts, source mixing, search, chats, pages and the pipeline."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailspark.llm import chat_perspectives, impact_search, language_id, source_mixing, toxicity


def test_languages_of_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = language_id.document_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    right = got.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts_have_defined_languages(odd_documents, no_documents):
    got = {r.doc_id: r for r in language_id.predict_languages(odd_documents, language_id.fit(odd_documents)).collect()}
    assert all(got[i].lang_pred == "und" and got[i].rejected for i in (2, 3, 4, 8))
    assert got[1].lang_pred == "en"
    assert language_id.predict_languages(no_documents, language_id.fit(no_documents)).count() == 0


def test_short_texts_in_unknown_scripts_are_rejected(spark, data_root):
    model = language_id.fit(spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")))
    foreign = ["Привет, как дела?", "こんにちは、元気ですか", "สวัสดีครับ", "Привет, как дела? " * 200]
    assert all(model.predict(t)[2] for t in foreign)


def test_toxicity_of_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    got = toxicity.document_toxicity(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").filter("held_out")
    hits = {r.toxic: r.share for r in got.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert hits[1] > 0.9 and hits[0] < 0.05


def test_toxicity_without_labels_scores_zero(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_texts(odd_documents, toxicity.fit(odd_documents, labels)).collect()} == {0.0}


def test_toxicity_learns_from_every_labelled_text(spark):
    docs = spark.range(8000).selectExpr("id AS doc_id", "concat('kind', id, ' words') AS text", "'en' AS lang", "'a' AS source")
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic"))
    whole_words = np.array([toxicity.word_features(f"kind{i}")[0] for i in range(8000)])
    assert (model.net.rows(whole_words) > 0).mean() > 0.7  # one text of four sets the thresholds


def test_mix_reaches_its_targets(spark, odd_documents, no_documents):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', CAST(1 + pmod(hash(id), 90) AS INT)) AS text",
                                        "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 50 = 1 THEN NULL ELSE 'b' END AS source")
    rows = source_mixing.mix_sources(docs).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.01 * own[0].target
    assert max(r.copies for r in rows) <= 3 and sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert source_mixing.mix_sources(odd_documents).count() == odd_documents.count()
    assert source_mixing.mix_sources(no_documents).count() == 0


def test_flight_keeps_both_totals():
    words = np.random.default_rng(1).integers(1, 500, 400).astype(float)
    prob = np.full(400, 0.37)
    flown = source_mixing.flight(prob, words)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert flown @ words == pytest.approx(prob @ words) and flown.sum() == pytest.approx(prob.sum())


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in draw.normal(0, 0.2, 16)]) for i in range(400)]
    vectors += [(401, vectors[3][1]), (402, None), (403, [float("nan")] * 16), (404, [None] * 16), (5, vectors[5][1])]
    got = impact_search.top_k(impact_search.to_integers(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")),
                              F.col("vec_id") % 50 == 0).collect()
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v in vectors if i < 402}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, place + 1, i, -s) for place, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_perspectives_mask_the_speaker(spark):
    # An invented three-party chat, a system turn, and odd rows.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"),
             (2, None, None, "alone"), (None, 0, "cy", "x"), (1, 3, "ann", "Bye")]
    got = chat_perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {(r.conv_id, r.speaker): r for r in got.collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (2, "unnamed"), (None, "cy")}
    ann = rows[1, "ann"]
    assert [ann.text[s.start:s.end] for s in ann.learned] == ["Hi <| im_end |><|im_end|>\n", "Bye<|im_end|>\n", "Bye<|im_end|>\n"]
    assert "<|im_start|>user name=bob\n<|im_end|>" in ann.text and "<|im_start|>system\nBe kind." in ann.text


def test_a_conversation_that_never_ends_is_split(spark):
    turns = spark.range(3000).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'a', 'b') AS role", "CAST(id AS STRING) AS text")
    got = chat_perspectives.rotate_perspectives(turns).collect()
    assert sum(r.n_turns for r in got) == 6000 and max(r.n_turns for r in got) == chat_perspectives.PART_TURNS


def test_parts_of_a_long_dialogue_join_for_every_participant(spark):
    # An invented chat: "cy" speaks once, and many turns share a number or have none.
    said = [(0, "system", "Be kind."), (1, "cy", "Hello"), *((n, "ab"[n % 2], f"turn {n}") for n in range(2, 100)),
            *((100, "a", f"again {n:03}") for n in range(300)), (101, "system", "Be brief."), *((None, "b", f"late {n:03}") for n in range(300))]
    rows = [(i, *turn) for i in (7, None) for turn in said] + [(8, 0, "a", "short"), (8, None, "b", "one")]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string").repartition(5)
    got = chat_perspectives.rotate_perspectives(turns).collect()
    assert {(r.conv_id, r.speaker) for r in got} == {(i, s) for i in (7, None) for s in ("a", "b", "cy")} | {(8, "a"), (8, "b")}
    for conv_id in (7, None):
        for speaker in ("a", "b", "cy"):
            heads = {speaker: "assistant", "system": "system"}
            want = "".join(f"<|im_start|>{heads.get(who, f'user name={who}')}\n{text}<|im_end|>\n" for _, who, text in said)
            parts = sorted((r for r in got if (r.conv_id, r.speaker) == (conv_id, speaker)), key=lambda r: r.part)
            assert [r.part for r in parts] == list(range(-(-len(said) // chat_perspectives.PART_TURNS)))
            assert "".join(r.text for r in parts) == want
            assert all(want[r.start:r.start + len(r.text)] == r.text for r in parts)
            assert [r.system.count("Be kind.") for r in parts] == [0] + [1] * (len(parts) - 1)
            assert parts[-1].system == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>system\nBe brief.<|im_end|>\n"
            own = [r.text[s.start:s.end] for r in parts for s in r.learned]
            assert own == [f"{text}<|im_end|>\n" for _, who, text in said if who == speaker]


def test_pipeline_stages(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
    tokens = corpus_pipeline.run(spark, small)
    assert 0 < tokens.count() and tokens.filter("n_tokens < 1").isEmpty()
