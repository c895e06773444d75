"""The filter audit against running every order document by document."""

import re
from itertools import permutations

from retailspark.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(rows):
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, lang in rows:
        text = text or ""
        words = WORD.findall(text)
        yield doc_id, lang or "", {f for f, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id}.items() if bad}


def plain_audit(rows, labels):
    docs = list(failed(rows))
    good, toxic = ({i for i, q, t in labels if (q, t)[k] == 1} for k in (0, 1))
    out, removed_by = {}, {}
    for part in {d[1] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[1] == part]
            gone = []
            for step, f in enumerate(order, 1):
                hit = [d for d in left if f in d[2]]
                again = sum(f in d[2] for d in gone)
                left, gone = [d for d in left if f not in d[2]], gone + hit
                out[part, order, step] = [len(left), len(hit), again, sum(d[1] == part and d[2] == {f} for d in docs),
                                          sum(d[0] in good for d in hit), sum(d[0] in toxic for d in hit)]
                removed_by[part, f] = removed_by.get((part, f), 0) + len(hit)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_running_every_order(spark):
    # Invented texts: copies, texts that continue others, markup, capitals and odd rows.
    long = " ".join(f"w{i}" for i in range(150))
    rows = [(i, [long, long + "x", long[:-1], "A B C", "a | b", "word " * 120, long.upper() + "#", "", None, "é" + long][i % 10],
             ["en", None, "", "de"][i % 4]) for i in range(400)]
    rows += [(1000 + i, long + f" tail{i // 3}", "en") for i in range(300)]
    labels = [(i, i % 3 % 2, i % 5 // 4) for i in range(0, 1300, 2)] + [(7, None, None)]
    got = filter_audit.filter_interactions(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5),
                                           spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain_audit(rows, labels)


def test_tries_hold_texts_that_branch_anywhere():
    texts = ["", "a", "ab", "abc", "abd", "b", "abcdef", "abcxef", "ab", "", "abcdef"]
    ids = [9, 8, 7, 6, 5, 4, 3, 2, 1, 0, 3]
    assert filter_audit.repeats(ids, texts, filter_audit.Trie()) == [
        any(t == u and j < i for j, u in zip(ids, texts)) for i, t in zip(ids, texts)]


def test_small_tries_find_the_same_repeats(spark, monkeypatch):
    rows = [(i, f"text {i % 50}", "en") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(7)
    monkeypatch.setattr(filter_audit, "TRIE_CHARS", 20)
    again = filter_audit.fault_masks(docs).filter(f"mask & {filter_audit.DUPLICATE} = {filter_audit.DUPLICATE}")
    assert {r.doc_id for r in again.collect()} == set(range(50, 500))


def test_empty_and_odd_tables(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(no_documents, labels).count() == 0
    got = filter_audit.filter_interactions(odd_documents, labels).collect()
    assert len(got) == 600 * 3
    assert sum(r.kept + r.removed for r in got if (r.filter_order, r.step) == ("ABCDE", 1)) == odd_documents.count()
