"""Column names and schemas of the invoice tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of landed invoice lines, in table order.
RAW_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
    "UnitPrice", "CustomerID", "Country", "landed_date",
]

RAW_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("landed_date", T.DateType()),
])

# Columns of the published (cleaned) line table, in table order.
CLEAN_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
    "UnitPrice", "CustomerID", "Country", "total_spend", "landed_date",
]

CLEAN_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("total_spend", T.DoubleType()),
    T.StructField("landed_date", T.DateType()),
])

# The anonymous buyer: null customer numbers are filled with this key.
ANONYMOUS_CUSTOMER = 0

# Placeholder for a missing product description.
NO_DESCRIPTION = "No Description"

# Non-product stock codes: postage, discounts, manual entries, carriage,
# charity, bank charges, padding, samples and bad-debt adjustments.
NON_PRODUCT_CODES = ["POST", "D", "M", "DOT", "C2", "CRUK", "BANK CHARGES", "PADS", "S", "B"]

# Codes removed before basket mining; PADS and C2 stay because they are sold
# like products.
NON_MERCHANDISE_CODES = ["DOT", "POST", "M", "D", "CRUK", "B", "S", "BANK CHARGES"]

# The ten numeric features of a customer profile, in table order.
PROFILE_FEATURES = [
    "recency", "frequency", "monetary", "is_first_time_buyer", "mean_time_interval",
    "mean_ticket_size", "mean_quantity", "mean_unique_item", "freq_per_month",
    "mean_spent_per_month",
]
