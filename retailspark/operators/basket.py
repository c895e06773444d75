"""Market-basket analysis: baskets, frequent itemsets and association rules.

Baskets stay sparse (one sorted array of descriptions per invoice); frequent
itemsets are counted in ``itemsets``, and rules are generated as a DataFrame:
every split of an itemset is enumerated with a bit mask and joined to the itemset
supports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.operators.itemsets import frequent_sets

# Separator used to turn a sorted itemset into a join key; it cannot occur in
# descriptions typed at a till.
_KEY_SEP = "\u0001"


def baskets(lines: DataFrame, min_items: int = 2, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per invoice the sorted distinct descriptions whose summed quantity is
    at least 1; keeps baskets with ``min_items`` or more.

    One shuffle by invoice serves both aggregations.
    """
    per_item = lines.select(*keys, "InvoiceNo", "Description", "Quantity").repartition(*keys, "InvoiceNo") \
        .groupBy(*keys, "InvoiceNo", "Description") \
        .agg(F.sum("Quantity").alias("_q")).filter(F.col("_q") >= 1)
    return per_item.groupBy(*keys, "InvoiceNo") \
        .agg(F.array_sort(F.collect_list("Description")).alias("items")) \
        .filter(F.size("items") >= min_items)


def frequent_itemsets(basket_df: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Itemsets contained in at least ``min_support`` of the baskets, with
    their support and size; itemsets sorted ascending."""
    sets, total = frequent_sets(basket_df, min_support)
    return sets.select("itemset", (F.col("n") / F.lit(float(total or 1))).alias("support"), F.size("itemset").alias("size"))


def association_rules(itemsets: DataFrame, min_lift: float = 1.0,
                      keys: tuple[str, ...] = ()) -> DataFrame:
    """Every split of a frequent itemset into antecedent and consequent, with
    support, confidence and lift; keeps ``lift >= min_lift``.

    Consequents may hold several items.  Lift is computed as
    ``supp(Z) / (supp(A) * supp(C))`` so that it is exactly symmetric.
    """
    sets = itemsets.filter(F.col("size") >= 2)
    top = (F.pow(F.lit(2), F.col("size")) - 2).cast("long")
    mask = F.explode(F.sequence(F.lit(1).cast("long"), top)).alias("_mask")
    splits = sets.select(*keys, "itemset", "support", mask)

    def in_a(x, i):
        return F.pmod(F.floor(F.col("_mask") / F.pow(F.lit(2), i)), F.lit(2)) == 1

    splits = splits.select(
        *keys, "support",
        F.filter("itemset", in_a).alias("antecedents"),
        F.filter("itemset", lambda x, i: ~in_a(x, i)).alias("consequents"),
    )
    lookup = itemsets.select(*keys, F.array_join("itemset", _KEY_SEP).alias("_k"), "support")
    a = lookup.withColumnsRenamed({"_k": "_ak", "support": "_sa"})
    c = lookup.withColumnsRenamed({"_k": "_ck", "support": "_sc"})
    rules = splits.withColumns({
        "_ak": F.array_join("antecedents", _KEY_SEP),
        "_ck": F.array_join("consequents", _KEY_SEP),
    }).join(a, [*keys, "_ak"]).join(c, [*keys, "_ck"])
    rules = rules.select(
        *keys, "antecedents", "consequents", "support",
        (F.col("support") / F.col("_sa")).alias("confidence"),
        (F.col("support") / (F.col("_sa") * F.col("_sc"))).alias("lift"),
    )
    # Supports are counts over the same total: a lift that truly equals the limit may come out a rounding error below.
    return rules.filter(F.col("lift") >= F.lit(min_lift * (1 - 1e-14)))


def top_rules(rules: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rules with the highest lift, then support, then the joined
    antecedent and consequent texts."""
    order = [F.col("lift").desc(), F.col("support").desc(),
             F.array_join("antecedents", "|").asc(), F.array_join("consequents", "|").asc()]
    top = rules.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "antecedents", "consequents", "support", "confidence", "lift")


def frequent_items(basket_df: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Descriptions contained in at least ``threshold`` of the baskets, with
    their share.  Counts are exact: one aggregation over exploded items."""
    total = basket_df.agg(F.count(F.lit(1))).scalar()
    counts = basket_df.select(F.explode("items").alias("Description")) \
        .groupBy("Description").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("Description", (F.col("_n") / total).alias("share")) \
        .filter(F.col("share") >= F.lit(threshold))


def invoice_countries(lines: DataFrame) -> DataFrame:
    """Each invoice's country: that of its first line by (InvoiceDate, StockCode)."""
    return lines.groupBy("InvoiceNo").agg(
        F.min(F.struct("InvoiceDate", "StockCode", "Country")).alias("_f")
    ).select("InvoiceNo", F.col("_f.Country").alias("Country"))


def pair_rules(basket_df: DataFrame, key: str, min_support: float) -> DataFrame:
    """Rules between two single products within each value of ``key``, for all
    values in one pass.

    Keeps rules with ``min_support`` and a lift of at least one, both judged on
    basket counts.  Products below the support leave their baskets before pairs
    are formed, since no pair with them can reach it.
    """
    support = F.lit(str(min_support)).cast("decimal(12,9)")
    totals = basket_df.groupBy(key).agg(F.count("*").alias("total"))
    bought = basket_df.select("InvoiceNo", key, F.explode("items").alias("item"))
    items = (bought.groupBy(key, "item").agg(F.count("*").alias("n")).join(totals, key)
             .filter(F.col("n") >= support * F.col("total")))
    kept = (bought.join(items.select(key, "item"), [key, "item"])
            .groupBy("InvoiceNo", key).agg(F.collect_list("item").alias("items")))
    pairs = (kept.select(key, F.explode("items").alias("antecedent"), "items")
             .select(key, "antecedent", F.explode("items").alias("consequent"))
             .filter(F.col("antecedent") != F.col("consequent"))
             .groupBy(key, "antecedent", "consequent").agg(F.count("*").alias("both")))
    return _lifted(pairs, items, [key], support)


def product_rules(basket_df: DataFrame, min_support: float) -> DataFrame:
    """Rules between two single products over all baskets, as in ``pair_rules``.

    Pairs are counted without ever being formed for a basket, so long baskets cost
    no more than short ones.
    """
    sets, total = frequent_sets(basket_df, min_support, max_size=2)
    first, second = F.col("itemset")[0], F.col("itemset")[1]
    items = sets.filter(F.size("itemset") == 1).select(first.alias("item"), "n", F.lit(total).alias("total"))
    both = sets.filter(F.size("itemset") == 2)
    pairs = (both.select(first.alias("antecedent"), second.alias("consequent"), F.col("n").alias("both"))
             .union(both.select(second, first, "n")))
    return _lifted(pairs, items, [], F.lit(str(min_support)).cast("decimal(12,9)"))


def _lifted(pairs: DataFrame, items: DataFrame, keys: list[str], support: Column) -> DataFrame:
    """Rules with enough support and a lift of at least one, from basket counts."""
    left = items.select(*keys, F.col("item").alias("antecedent"), F.col("n").alias("n_a"), "total")
    right = items.select(*keys, F.col("item").alias("consequent"), F.col("n").alias("n_c"))
    return (pairs.join(left, [*keys, "antecedent"]).join(right, [*keys, "consequent"])
            .filter((F.col("both") >= support * F.col("total")) & (F.col("both") * F.col("total") >= F.col("n_a") * F.col("n_c")))
            .select(*keys, "antecedent", "consequent", (F.col("both") / F.col("total")).alias("support"),
                    (F.col("both") / F.col("n_a")).alias("confidence"),
                    (F.col("both") * F.col("total") / (F.col("n_a") * F.col("n_c"))).alias("lift")))


def recommend(lines: DataFrame, rules: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products each customer is most likely to add next.

    ``lines`` are merchandise lines, ``rules`` single-product rules (``antecedent``,
    ``consequent``, ``confidence``).  A product is a candidate if it follows from
    one that the customer has bought and was not bought yet; its score is the
    highest confidence among those rules.  Ties go to the smaller description.
    """
    owned = lines.filter("Quantity > 0").select("CustomerID", "Description").distinct()
    # A rule from each product to itself tells which candidates the customer has.
    itself = rules.select("consequent", "consequent", F.lit(None).cast("double"), F.lit(True)).distinct()
    steps = rules.select("antecedent", "consequent", "confidence", F.lit(False).alias("has")).union(itself)
    # All candidates of a customer arise in one task and need no further shuffle.
    followed = (owned.repartition("CustomerID").join(F.broadcast(steps), F.col("Description") == F.col("antecedent"))
                .groupBy("CustomerID", F.col("consequent").alias("Description"))
                .agg(F.max("confidence").alias("score"), F.max("has").alias("has")))
    best = Window.partitionBy("CustomerID").orderBy(F.desc("score"), "Description")
    return (followed.filter(~F.col("has")).withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= n)
            .select("CustomerID", "rank", "Description", "score"))
