"""Readers for the raw input tables.

A raw table is stored as Parquet at ``<root>/<name>.parquet`` (a file or a
folder of part files).  Every reader applies the declared schema and turns
floating NaN into NULL, so that later comparisons treat missing as missing
(``NaN > 0`` is true in Spark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from factorlake.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column; other columns pass through."""
    cols = [
        F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return nan_to_null(spark.read.schema(schema).parquet(path))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema."""
    return read_parquet(spark, table_path(root, name), SCHEMAS[name])


def stream_raw(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open the Parquet files at ``path`` (a folder or a glob) as a stream of raw table ``name``.

    The declared schema of ``name`` is applied; files arriving under the path
    later become new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return nan_to_null(reader.parquet(path))


class RawTables:
    """Lazy access to the raw tables of one data folder: ``RawTables(spark, root).msf_v2``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)
