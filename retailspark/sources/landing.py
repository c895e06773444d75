"""Text and database connectors for landed invoice lines.

CSV files are read under an explicit schema; malformed lines are kept apart
with their raw text instead of being dropped or failing the job.  A null is an
empty field, an empty text is a quoted one, and quoted text may hold line
breaks, quotes and backslashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailspark.schema import RAW_SCHEMA
from retailspark.session import materialize

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
# The reader puts ``nullValue`` in place of an empty unquoted field.  A code point
# that no text uses keeps such fields apart from quoted empty ones.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\uffff", "emptyValue": "", "multiLine": "true"}

# One task reads a whole CSV file, so no file may grow with the table.
ROWS_PER_FILE = 1_000_000

LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    """Spark 4 only accepts a short list of charsets unless the legacy flag is
    set; cp1252 needs it.  The flag must be set when the scan runs."""
    if encoding.lower().replace("_", "-") not in ("utf-8", "utf8", "us-ascii", "iso-8859-1", "utf-16"):
        spark.conf.set(LEGACY_CHARSETS, "true")


def read_invoice_csv(spark: SparkSession, path: str, encoding: str = "windows-1252",
                     schema: T.StructType = RAW_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Read headered CSV invoice lines under ``schema``.

    Returns ``(rows, rejected)``: the parsed rows in schema order, and the
    lines whose field count or types did not parse, as ``raw string``.  Lines
    end with a line feed.  Each file is read by one task, since quoted text may
    hold line breaks: land large tables as many files.
    """
    _allow_charset(spark, encoding)
    with_corrupt = T.StructType(schema.fields + [T.StructField("_corrupt", T.StringType())])
    df = spark.read.options(**READ_OPTIONS).option("encoding", encoding) \
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt") \
        .schema(with_corrupt).csv(path)
    df = materialize(df)
    rows = df.filter(F.col("_corrupt").isNull()).select(*schema.fieldNames())
    rejected = df.filter(F.col("_corrupt").isNotNull()).select(F.col("_corrupt").alias("raw"))
    return rows, rejected


def write_invoice_csv(df: DataFrame, path: str, encoding: str = "windows-1252") -> str:
    """Write invoice lines as headered CSV with standard quoting."""
    _allow_charset(df.sparkSession, encoding)
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("encoding", encoding) \
        .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)
    return path


def unload_table(df: DataFrame, path: str) -> str:
    """Dump a whole source table to headered UTF-8 CSV files of bounded size."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)
    return path


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


# Column types of the relational target table of cleaned lines.
TARGET_COLUMN_TYPES = ("InvoiceNo VARCHAR(32), StockCode VARCHAR(32), Description VARCHAR(2000), "
                       "Quantity INTEGER, InvoiceDate TIMESTAMP, UnitPrice DOUBLE PRECISION, "
                       "CustomerID INTEGER, Country VARCHAR(64), total_spend DOUBLE PRECISION")


def load_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Create the typed target table and bulk-load rows into it, replacing
    earlier content."""
    df.select("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
              "CustomerID", "Country", "total_spend") \
        .write.mode("overwrite").option("createTableColumnTypes", TARGET_COLUMN_TYPES) \
        .option("batchsize", 10000).jdbc(url, table, properties=properties or {})
