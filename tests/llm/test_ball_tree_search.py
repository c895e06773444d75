"""Ranked lexical search against a plain computation over all documents."""

import math
import re
from collections import Counter

import numpy as np

from retailspark.llm import ball_tree_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k=10):
    counts = {i: Counter(words(t)) for i, t in docs}
    n_docs, n_terms = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in holding.items()}
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 100 - 90 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(words(text)) if t in c)
            scores += [(-score, doc)] if score else []
        rows += [(item, place + 1, doc, -s) for place, (s, doc) in enumerate(sorted(scores)[:k])]
    return rows


def test_search_equals_a_plain_computation(spark):
    draw = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Straße", "ÉTÉ", "été", "日本"]
    odds = 1 / np.arange(1, len(vocabulary) + 1)
    # Invented texts with a few frequent and many rare words, a large group of copies, and odd rows.
    docs = [(i, " ".join(draw.choice(vocabulary, draw.integers(1, 60), p=odds / odds.sum()))) for i in range(700)]
    docs += [(1000 + i, docs[3][1].upper()) for i in range(300)]
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "w1 " * 20000), (2004, "w200,w201;w202")]
    items = [(i, docs[i * 7][1] + " unseen") for i in range(40)] + [(90, None), (91, "?"), (92, "nowhere"), (93, "W200 w201")]
    got = ball_tree_search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain_search(docs, items))


def test_bounds_skip_documents_that_cannot_win():
    # Short texts on topics of their own: most balls lie far from any one item.
    draw = np.random.default_rng(4)
    ids = np.concatenate([np.sort(draw.choice(10, 5, replace=False)) + 10 * (i % 50) for i in range(5000)])
    rows = ball_tree_search.Rows(np.arange(5000), np.full(5000, 5), ids, np.full(len(ids), 500_000))
    search = ball_tree_search.Search([np.arange(5)], np.full(500, 3000), [ball_tree_search.Best(10)])
    search.block(rows)
    query = np.zeros(500, np.int64)
    query[:5] = 3000
    assert list(search.best[0].score) == sorted(rows.times(query), reverse=True)[:10]
    assert search.opened < 0.2 * search.seen


def test_empty_tables_find_nothing(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "the lazy dog"), (1, "the lazy dog"), (None, "fox")], "item_id long, text string")
    assert ball_tree_search.ranked_search(no_documents, items).count() == 0
    assert ball_tree_search.ranked_search(odd_documents, items.limit(0)).count() == 0
    found = ball_tree_search.ranked_search(odd_documents, items).collect()
    assert {(r.item_id, r["rank"], r.doc_id) for r in found} == {(1, 1, 1), (1, 2, 1), (None, 1, 1), (None, 2, 1)}
