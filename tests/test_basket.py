import itertools

import pytest
from pyspark.sql import functions as F

from retailspark.operators import basket, itemsets
from retailspark.operators.cleaning import standardize_lines
from retailspark.plans import basket as plans
from retailspark.plans.cleaning import canonical_description_table, stored_lines
from retailspark.sources.tables import read_invoice_lines


def _baskets(spark, item_lists):
    return spark.createDataFrame([(str(i), sorted(items)) for i, items in enumerate(item_lists)],
                                 "InvoiceNo string, items array<string>")


def test_published_rule_counts(spark):
    # 16,852 baskets: 575 hold both cups, 119 only the pink one, 353 only the green one;
    # every basket is padded to two items with fillers unique to it (made up for the test).
    lists = [["PINK CUP", "GREEN CUP"]] * 575 + [["PINK CUP"]] * 119 + [["GREEN CUP"]] * 353
    lists += [[]] * (16852 - len(lists))
    padded = [items + [f"filler {i} {j}" for j in range(2 - len(items))] for i, items in enumerate(lists)]
    sets = basket.frequent_itemsets(_baskets(spark, padded), 0.03)
    rules = {(tuple(r["antecedents"]), tuple(r["consequents"])): r
             for r in basket.association_rules(sets).collect()}
    ab = rules[(("PINK CUP",), ("GREEN CUP",))]
    ba = rules[(("GREEN CUP",), ("PINK CUP",))]
    assert ab["support"] == pytest.approx(0.034121, abs=1e-6)
    assert ab["confidence"] == pytest.approx(0.828530, abs=1e-6)
    assert ba["confidence"] == pytest.approx(0.619612, abs=1e-6)
    assert ab["lift"] == pytest.approx(15.045681, abs=1e-6)
    assert ab["lift"] == ba["lift"]


def test_rules_match_brute_force_with_multi_item_consequents(spark):
    lists = [["a", "b", "c"]] * 6 + [["a", "b"]] * 2 + [["c", "d"]] * 2 + [["a", "d"]]
    sets = basket.frequent_itemsets(_baskets(spark, lists), 0.3)
    got = {(tuple(r["antecedents"]), tuple(r["consequents"])): (r["support"], r["confidence"], r["lift"])
           for r in basket.association_rules(sets, min_lift=0.0).collect()}
    n = len(lists)

    def supp(s):
        return sum(1 for b in lists if set(s) <= set(b)) / n

    items = sorted({x for b in lists for x in b})
    want = {}
    for size in range(2, len(items) + 1):
        for z in itertools.combinations(items, size):
            if supp(z) < 0.3:
                continue
            for r in range(1, size):
                for a in itertools.combinations(z, r):
                    c = tuple(x for x in z if x not in a)
                    want[(a, c)] = (supp(z), supp(z) / supp(a), supp(z) / (supp(a) * supp(c)))
    assert set(got) == set(want)
    assert any(len(c) == 2 for _, c in got)
    for key, (s, conf, lift) in want.items():
        assert got[key] == pytest.approx((s, conf, lift))


def test_itemsets_match_brute_force_on_real_baskets(spark, small):
    from retailspark.plans.basket import merchandise_baskets
    b = merchandise_baskets(spark, small)
    lists = [set(r["items"]) for r in b.collect()]
    got = {tuple(r["itemset"]): r["support"] for r in basket.frequent_itemsets(b, 0.02).collect()}
    n = len(lists)
    counts = {}
    for items in lists:
        for size in (1, 2, 3):
            for z in itertools.combinations(sorted(items), size):
                counts[z] = counts.get(z, 0) + 1
    want = {z: c / n for z, c in counts.items() if c / n >= 0.02}
    assert {k for k in got if len(k) <= 3} == set(want)
    assert all(len(k) <= 3 for k in got)


def test_top_rules_order(spark):
    rules = spark.createDataFrame(
        [(["a"], ["b"], 0.1, 0.5, 2.0), (["b"], ["a"], 0.1, 0.4, 2.0), (["c"], ["d"], 0.2, 0.9, 3.0)],
        "antecedents array<string>, consequents array<string>, support double, confidence double, lift double")
    got = [(r["rank"], r["antecedents"][0]) for r in basket.top_rules(rules, 2).collect()]
    assert got == [(1, "c"), (2, "a")]


def test_support_of_a_few_baskets_keeps_every_itemset(spark):
    # Two of 40 invented baskets are a support of 0.05: all subsets of the shared items count.
    lists = [["a", "b", "c", "d"]] * 2 + [[f"x{i}", f"y{i}"] for i in range(38)]
    got = {tuple(r["itemset"]) for r in basket.frequent_itemsets(_baskets(spark, lists), 0.05).collect()}
    assert got == {z for size in range(1, 5) for z in itertools.combinations("abcd", size)}


def test_a_lift_of_exactly_one_stays(spark):
    sets = [(["a"], 52 / 4966, 1), (["b"], 3056 / 4966, 1), (["a", "b"], 32 / 4966, 2)]
    rules = basket.association_rules(spark.createDataFrame(sets, "itemset array<string>, support double, size int"))
    assert rules.count() == 2


def test_sets_are_counted_over_many_blocks(spark):
    # Invented baskets in nine partitions, so that no block alone decides which sets are frequent.
    lists = [[c for i, c in enumerate("abcdefg") if (n * 37 + i * i) % (i + 2) < 2] for n in range(300)]
    sets, total = itemsets.frequent_sets(_baskets(spark, lists).repartition(9), 0.2, max_size=3)
    want = {z: sum(set(z) <= set(b) for b in lists) for size in (1, 2, 3) for z in itertools.combinations("abcdefg", size)}
    assert total == 300
    assert {tuple(r["itemset"]): r["n"] for r in sets.collect()} == {z: n for z, n in want.items() if n >= 60}


def test_product_rules_equal_rules_from_formed_pairs(spark):
    # Invented baskets of very different lengths.
    lists = [[c for i, c in enumerate("abcdefgh") if (n * 31 + i * i) % (i + 2) < 2] for n in range(200)]
    one = _baskets(spark, lists).filter("size(items) > 1").withColumn("shop", F.lit(0))
    want = basket.pair_rules(one, "shop", 0.1).drop("shop").collect()
    assert want and sorted(basket.product_rules(one, 0.1).collect()) == sorted(want)


def test_rules_are_the_same_with_descriptions_joined_last(spark, small, scratch):
    lookup = canonical_description_table(spark, small)
    own = standardize_lines(read_invoice_lines(spark, small))
    late = plans.basket_analysis(own, f"{scratch}/late", 0.02, lookup)
    first = plans.basket_analysis(stored_lines(spark, small), f"{scratch}/first", 0.02)
    assert not late.isEmpty() and sorted(late.collect()) == sorted(first.collect())
