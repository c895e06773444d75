"""Market-basket jobs over a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.operators import basket, filters
from retailspark.operators.cleaning import apply_canonical_descriptions, drop_defects, standardize_lines
from retailspark.plans.cleaning import CLEANED_LINES_CTE, canonical_description_table, described_lines
from retailspark.plans.reports import _sql_list
from retailspark.schema import NON_MERCHANDISE_CODES
from retailspark.session import scratch_path, stored
from retailspark.sources.tables import read_invoice_lines

BASKETS_SQL = f"""WITH {CLEANED_LINES_CTE},
merch AS (SELECT * FROM cleaned WHERE CustomerID <> 0
          AND StockCode NOT IN ({_sql_list(NON_MERCHANDISE_CODES)}) AND total_spend >= 0),
per_item AS (SELECT InvoiceNo, Description FROM merch GROUP BY 1, 2 HAVING sum(Quantity) >= 1)
SELECT InvoiceNo, list_sort(list(Description)) AS items FROM per_item GROUP BY 1 HAVING count(*) >= 2"""

APPROX_FREQUENT_ITEMS_SQL = f"""WITH b AS ({BASKETS_SQL}),
n AS (SELECT count(*) AS total FROM b)
SELECT Description, count(*) / any_value(n.total) AS share
FROM (SELECT unnest(items) AS Description FROM b), n GROUP BY Description
HAVING count(*) / any_value(n.total) >= 0.01"""


def merchandise_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Baskets of the merchandise lines of identified customers."""
    return basket.baskets(filters.merchandise_only(described_lines(spark, root)))


def frequent_itemset_table(spark: SparkSession, root: str, min_support: float = 0.005) -> DataFrame:
    return basket.frequent_itemsets(merchandise_baskets(spark, root), min_support)


def association_rule_table(spark: SparkSession, root: str, min_support: float = 0.005) -> DataFrame:
    return basket.association_rules(frequent_itemset_table(spark, root, min_support))


def top_rule_table(spark: SparkSession, root: str) -> DataFrame:
    return basket.top_rules(association_rule_table(spark, root), 20)


def frequent_item_table(spark: SparkSession, root: str) -> DataFrame:
    return basket.frequent_items(merchandise_baskets(spark, root), 0.01)


def basket_analysis(lines: DataFrame, out_dir: str, min_support: float = 0.005,
                    descriptions: DataFrame | None = None) -> DataFrame:
    """Market-basket job over cleaned lines: drop defects, trim spend
    outliers (fences, then z-scores), keep merchandise, build baskets, mine
    itemsets and rules.  Writes ``itemsets`` and ``rules`` as Parquet under
    ``out_dir`` and returns the rules read back.

    Lines that still carry their own descriptions come with the lookup of the
    canonical ones.  It is joined after the trimming, which reads no description."""
    trimmed = lines.transform(drop_defects) \
        .transform(lambda d: filters.iqr_filter(d, "total_spend", 1.5)) \
        .transform(lambda d: filters.zscore_filter(d, "total_spend", 3.0)) \
        .transform(filters.merchandise_only)
    if descriptions is not None:
        trimmed = apply_canonical_descriptions(trimmed, descriptions)
    sets = basket.frequent_itemsets(basket.baskets(trimmed), min_support)
    sets_path = os.path.join(out_dir, "itemsets")
    sets.write.mode("overwrite").parquet(sets_path)
    sets = lines.sparkSession.read.parquet(sets_path)
    rules = basket.association_rules(sets)
    rules_path = os.path.join(out_dir, "rules")
    rules.write.mode("overwrite").parquet(rules_path)
    return lines.sparkSession.read.parquet(rules_path)


def basket_analysis_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The job over the folder's landed lines, which are cheap to read once per statistic."""
    return basket_analysis(standardize_lines(read_invoice_lines(spark, root)), out_dir or scratch_path(spark, "basket-analysis"),
                           descriptions=stored(canonical_description_table(spark, root)))


def country_pair_rule_table(spark: SparkSession, root: str, min_support: float = 0.02) -> DataFrame:
    """Rules between two products within each invoice's country."""
    merch = filters.merchandise_only(described_lines(spark, root))
    located = basket.baskets(merch).join(basket.invoice_countries(merch), "InvoiceNo")
    return basket.pair_rules(located, "Country", min_support)


def recommendation_table(spark: SparkSession, root: str, min_support: float = 0.005, n: int = 5) -> DataFrame:
    """Products that customers have not bought yet but that often share a basket
    with products they have."""
    merch = stored(filters.merchandise_only(described_lines(spark, root)))
    return basket.recommend(merch, basket.product_rules(basket.baskets(merch), min_support), n)


RECOMMEND_PRODUCTS_SQL = f"""WITH b AS ({BASKETS_SQL}), {CLEANED_LINES_CTE},
i AS (SELECT InvoiceNo, unnest(items) AS item FROM b),
t AS (SELECT count(*) AS total FROM b),
one AS (SELECT item, count(*) AS n FROM i GROUP BY 1),
rule AS (SELECT x.item AS a, y.item AS c, count(*) AS n FROM i x JOIN i y ON x.InvoiceNo = y.InvoiceNo AND x.item <> y.item GROUP BY 1, 2),
good AS (SELECT a, c, rule.n / ia.n AS confidence FROM rule JOIN one ia ON ia.item = a JOIN one ic ON ic.item = c, t
         WHERE rule.n * 200 >= total AND rule.n * total >= ia.n * ic.n),
owned AS (SELECT DISTINCT CustomerID, Description FROM cleaned WHERE CustomerID <> 0 AND Quantity > 0
          AND StockCode NOT IN ({_sql_list(NON_MERCHANDISE_CODES)}) AND total_spend >= 0),
next AS (SELECT CustomerID, c AS Description, max(confidence) AS score FROM owned JOIN good ON a = Description GROUP BY 1, 2)
SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, Description) AS INTEGER) AS rank,
       Description, score
FROM next ANTI JOIN owned USING (CustomerID, Description) QUALIFY rank <= 5"""

COUNTRY_PAIR_RULES_SQL = f"""WITH {CLEANED_LINES_CTE},
merch AS (SELECT * FROM cleaned WHERE CustomerID <> 0
          AND StockCode NOT IN ({_sql_list(NON_MERCHANDISE_CODES)}) AND total_spend >= 0),
per_item AS (SELECT InvoiceNo, Description FROM merch GROUP BY 1, 2 HAVING sum(Quantity) >= 1),
big AS (SELECT InvoiceNo FROM per_item GROUP BY 1 HAVING count(*) >= 2),
place AS (SELECT InvoiceNo, Country FROM (SELECT InvoiceNo, Country, row_number() OVER (
          PARTITION BY InvoiceNo ORDER BY InvoiceDate, StockCode, Country) AS r FROM merch) WHERE r = 1),
b AS (SELECT p.InvoiceNo, Country, Description FROM per_item p JOIN big USING (InvoiceNo) JOIN place USING (InvoiceNo)),
n AS (SELECT Country, count(DISTINCT InvoiceNo) AS total FROM b GROUP BY 1),
i AS (SELECT Country, Description, count(*) AS n FROM b GROUP BY 1, 2),
p AS (SELECT x.Country, x.Description AS antecedent, y.Description AS consequent, count(*) AS both_n
      FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.Description <> y.Description GROUP BY 1, 2, 3)
SELECT p.Country, antecedent, consequent, both_n / total AS support, both_n / a.n AS confidence,
       both_n * total / (a.n * c.n) AS lift
FROM p JOIN n ON n.Country = p.Country JOIN i a ON a.Country = p.Country AND a.Description = antecedent
JOIN i c ON c.Country = p.Country AND c.Description = consequent
WHERE both_n * 50 >= total AND both_n * total >= a.n * c.n"""


def monthly_pair_rule_table(spark: SparkSession, root: str, min_support: float = 0.03) -> DataFrame:
    """Rules between two products within each month, to see seasonal pairs."""
    merch = filters.merchandise_only(described_lines(spark, root))
    months = merch.groupBy("InvoiceNo").agg(F.trunc(F.min("InvoiceDate").cast("date"), "month").alias("month"))
    return basket.pair_rules(basket.baskets(merch).join(months, "InvoiceNo"), "month", min_support)


MONTHLY_PAIR_RULES_SQL = f"""WITH baskets AS ({BASKETS_SQL}), {CLEANED_LINES_CTE},
started AS (SELECT InvoiceNo, CAST(date_trunc('month', min(InvoiceDate)) AS DATE) AS month FROM cleaned
            WHERE CustomerID <> 0 AND StockCode NOT IN ({_sql_list(NON_MERCHANDISE_CODES)}) AND total_spend >= 0 GROUP BY 1),
b AS (SELECT InvoiceNo, month, unnest(items) AS item FROM baskets JOIN started USING (InvoiceNo)),
n AS (SELECT month, count(DISTINCT InvoiceNo) AS total FROM b GROUP BY 1),
i AS (SELECT month, item, count(*) AS n FROM b GROUP BY 1, 2),
p AS (SELECT x.month, x.item AS antecedent, y.item AS consequent, count(*) AS both_n
      FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.item <> y.item GROUP BY 1, 2, 3)
SELECT p.month, antecedent, consequent, both_n / total AS support, both_n / a.n AS confidence, both_n * total / (a.n * c.n) AS lift
FROM p JOIN n ON n.month = p.month JOIN i a ON a.month = p.month AND a.item = antecedent JOIN i c ON c.month = p.month AND c.item = consequent
WHERE both_n * 100 >= 3 * total AND both_n * total >= a.n * c.n"""
