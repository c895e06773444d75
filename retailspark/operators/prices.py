"""Price history of products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailspark.schema import NON_MERCHANDISE_CODES


def price_history(lines: DataFrame, k: float = 1.5) -> DataFrame:
    """Every unit price a product was sold at, in order of appearance.

    Only sales at a positive price count, without postage, fees and other
    non-merchandise codes.  ``change`` is relative to the product's previous new
    price.  ``is_outlier`` marks prices outside the fences of the product's own
    lines, ``k`` interquartile ranges beyond the quartiles.  Lines are counted per
    product and price first, so quartiles are taken over a product's few prices.
    """
    sold = lines.filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0) & ~F.col("StockCode").isin(NON_MERCHANDISE_CODES))
    prices = sold.groupBy("StockCode", "UnitPrice").agg(
        F.min("InvoiceDate").alias("first_seen"), F.max("InvoiceDate").alias("last_seen"), F.count("*").alias("lines"))
    product = Window.partitionBy("StockCode")
    quartiles = F.percentile("UnitPrice", F.array(F.lit(0.25), F.lit(0.75)), F.col("lines")).over(product)
    price, low, high = F.col("UnitPrice"), F.col("q")[0], F.col("q")[1]
    reach = F.lit(k) * (high - low)
    return (prices.withColumns({"q": quartiles, "previous_price": F.lag("UnitPrice").over(product.orderBy("first_seen", "UnitPrice"))})
            .select("StockCode", "UnitPrice", "first_seen", "last_seen", "lines", "previous_price",
                    ((price - F.col("previous_price")) / F.col("previous_price")).alias("change"),
                    ((high != low) & ((price <= low - reach) | (price >= high + reach))).alias("is_outlier")))
