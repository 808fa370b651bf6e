"""Dimension exports as CSV, and relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revline.schemas import SALES_ORDERS

# Columns of the dimensions' CSV exports: no created_at, 1/0 flags.
CSV_COLUMNS = {
    "salespersons": "id bigint, name string, email string, region string, hire_date date, is_active int",
    "products": "id bigint, product_name string, category string, unit_price decimal(10,2), is_active int",
}


def csv_scan(spark: SparkSession, path: str, table: str = "salespersons") -> DataFrame:
    """Reads a dimension's CSV export: header row, CRLF or LF line ends, ISO dates, 1/0 flags, empty
    fields as NULL and double-quoted values kept exactly, with a quote inside them doubled.

    The flag is read as an integer and then turned into a boolean, since a boolean column
    would not accept 1 and 0.
    """
    df = (spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True).option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST")
          .schema(CSV_COLUMNS[table]).csv(path))
    return df.withColumn("is_active", F.when(F.col("is_active") == 1, True)
                         .when(F.col("is_active") == 0, False))


def jdbc_scan(spark: SparkSession, url: str, table: str, lower: int, upper: int, partitions: int,
              column: str = "id", properties: dict | None = None) -> DataFrame:
    """Reads the sales fact from a database table in ``partitions`` parallel ranges of ``column``.

    The bounds only decide the stride: the first range also takes every smaller id (and
    NULL), the last every larger one, so each row is read exactly once for any bounds.
    Columns are cast to the declared types.
    """
    df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    lower_names = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower_names[f.name.lower()]).cast(f.dataType).alias(f.name) for f in SALES_ORDERS.fields])
