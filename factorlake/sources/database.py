"""JDBC readers for the licensed source databases.

``read_database`` loads a table or a query result and coerces columns to a
declared schema.  ``read_database_partitioned`` reads a large table as many
disjoint slices of a numeric key at once (one JDBC query per Spark task), in
place of fetching securities in serial batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorlake.sources.raw import nan_to_null


def coerce(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema`` (by name, case-insensitive); absent columns become NULL."""
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = lower.get(field.name.lower())
        col = F.col(src) if src is not None else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return nan_to_null(df.select(*cols))


def read_database(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a table name or a ``SELECT`` text over JDBC; pass user, password, driver in ``options``."""
    reader = spark.read.format("jdbc").option("url", url)
    is_query = table_or_query.lstrip().lower().startswith(("select", "with"))
    reader = reader.option("query" if is_query else "dbtable", table_or_query)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return coerce(df, schema) if schema is not None else df


def read_database_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` disjoint ranges of ``column`` in parallel.

    Spark issues one query per range; the first and last ranges are open, so
    rows outside the bounds are still read exactly once.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return coerce(df, schema) if schema is not None else df
