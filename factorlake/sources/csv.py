"""CSV reader for published series whose numbers may carry thousands separators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, NumericType, StringType, StructField, StructType


def parse_number(col, thousands: str | None = ",") -> "F.Column":
    """Text to double: strip the thousands separator; unreadable text becomes NULL."""
    text = F.trim(col.cast("string"))
    if thousands:
        text = F.regexp_replace(text, F.lit(thousands).cast("string"), F.lit(""))
    value = text.try_cast(DoubleType())
    return F.nanvl(value, F.lit(None).cast(DoubleType()))


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Iterable[str],
    numeric: Iterable[str] = (),
    thousands: str | None = ",",
) -> DataFrame:
    """Read ``columns`` of a headed CSV, by their names, as text and parse the ``numeric`` ones to doubles."""
    df = spark.read.option("header", True).csv(path)
    numeric = set(numeric)
    return df.select(*[parse_number(F.col(c), thousands).alias(c) if c in numeric else F.col(c) for c in columns])


def read_checked_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every line of a headed CSV in the types of ``schema``, or as it stands with the ``reason`` why it can't be read.

    The file has the columns of ``schema`` in that order, one record a line. ``reason`` is ``fields`` (not as many as
    columns), ``number`` or ``date``; such a line is kept in ``line`` and its other columns are NULL. Both are
    NULL for a readable line, whose empty fields are NULL. Lines equal to the header are skipped.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema] + [StructField("__corrupt", StringType())])
    parsed = F.from_csv("value", text.simpleString()[7:-1].replace(":", " "), {"columnNameOfCorruptRecord": "__corrupt"})
    lines = spark.read.text(path).where(F.col("value") != ",".join(schema.names)).select("value", parsed.alias("fields"))

    def unreadable(field: StructField):
        raw, value = F.col("fields")[field.name], F.col("fields")[field.name].try_cast(field.dataType)
        bad = value.isNull() | F.isnan(value) if isinstance(field.dataType, DoubleType) else value.isNull()
        return raw.isNotNull() & bad

    numbers = [unreadable(f) for f in schema if isinstance(f.dataType, NumericType)]
    dates = [unreadable(f) for f in schema if isinstance(f.dataType, DateType)]
    reason = F.when(F.col("fields")["__corrupt"].isNotNull(), "fields")
    for name, found in (("number", numbers), ("date", dates)):
        if found:
            reason = reason.when(reduce(Column.__or__, found), name)
    checked = lines.withColumn("reason", reason)
    sound = F.col("reason").isNull()
    values = [F.when(sound, F.col("fields")[f.name].try_cast(f.dataType)).alias(f.name) for f in schema]
    return checked.select(*values, "reason", F.when(~sound, F.col("value")).alias("line"))


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` from a headed CSV, in its types; text stays as it is written."""
    df = spark.read.option("header", True).csv(path)
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
