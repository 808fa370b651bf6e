"""Reading the stored tables with their declared schemas.

A stored file whose column names or types differ from the declared schema is
refused rather than silently cast: a widened or renamed column usually means
the writer changed, and reports would otherwise drift without notice.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from revline.schemas import TABLES


FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A stored table's schema differs from the declared one."""


def _describe(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Returns ``df`` if its columns and types equal the declared schema of ``table``."""
    declared = _describe(TABLES[table])
    found = _describe(df.schema)
    if found != declared:
        missing = [c for c in declared if c not in found]
        extra = [c for c in found if c not in declared]
        raise SchemaMismatch(f"{table}: stored schema differs from the declared one; "
                             f"expected but not found {missing}, found but not declared {extra}")
    return df


def table_path(tables_dir: str, table: str) -> str:
    return os.path.join(tables_dir, f"{table}.parquet")


def _layouts(spark: SparkSession, files: list[str]) -> list[str]:
    """One file for each different layout of columns that the footers of ``files`` state.

    Only footers are read, many at a time.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def layout(file: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return list(dict(zip(pool.map(layout, files), files)).values())


def table_scan(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads one stored table as it is, all rows and statuses, refusing a differing schema in any file.

    ``path`` is the table's Parquet file or folder.  Every file is held against the declared schema on its
    own: merged schemas would widen a narrower decimal and fill a missing column.  The read is
    lazy: filters and projections applied later reach the Parquet scan.
    """
    df = check_schema(spark.read.parquet(path), table)
    files = df.inputFiles()
    if len(files) > 1:
        for file in _layouts(spark, files):
            check_schema(spark.read.parquet(file), table)
    return df


@dataclass
class Model:
    """The star schema: the sales fact, both dimensions and the stored month-end summary.

    Tables are read on first use, so a report touches only the tables it needs.
    """

    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = table_scan(self.spark, table_path(self.tables_dir, name), name)
        return self._cache[name]

    @property
    def sales(self) -> DataFrame:
        return self.table("sales_orders")

    @property
    def salespersons(self) -> DataFrame:
        return self.table("salespersons")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def report_cache(self) -> DataFrame:
        return self.table("report_cache")

    @property
    def order_intake(self) -> DataFrame:
        return self.table("order_intake")

    def with_tables(self, **frames: DataFrame) -> "Model":
        """A copy of the model with some tables replaced by the given DataFrames."""
        names = {"sales": "sales_orders", "cache": "report_cache", "intake": "order_intake"}
        m = Model(self.spark, self.tables_dir, dict(self._cache))
        for k, v in frames.items():
            m._cache[names.get(k, k)] = v
        return m


def load_model(spark: SparkSession, tables_dir: str) -> Model:
    """The star schema stored as ``<tables_dir>/<table>.parquet``."""
    return Model(spark, tables_dir)


def model_of(spark: SparkSession, **frames: DataFrame) -> Model:
    """A model made of DataFrames already in hand (sales=..., salespersons=..., products=...)."""
    return Model(spark, "").with_tables(**frames)
