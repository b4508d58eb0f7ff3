"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.sources.store import shared_root


_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch: list[str] = []


def shared_path(spark: SparkSession, label: str) -> str:
    """A new path below the session's ``spark.checkpoint.dir``, or its table warehouse where that is not set."""
    return f"{_scratch[-1] if _scratch else shared_root(spark)}/{label}-{uuid4().hex}"


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Inside the block, shared paths lie in a new folder, which is removed at its end: write results elsewhere first."""
    _scratch.append(f"{shared_root(spark)}/scratch-{uuid4().hex}")
    try:
        yield
    finally:
        _remove(spark, _scratch.pop())


@contextmanager
def stored_alone(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``scratch``, but yields a function that stores one table, which outlasts the block."""
    path = shared_path(spark, label)

    def keep(df: DataFrame) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with scratch(spark):
        yield keep


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and read it from there.

    The plan above starts at the files, so it prunes columns, and a lost executor
    does not send the job back to the inputs.
    """
    path = shared_path(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[out] = path
    return out


def discard(df: DataFrame) -> None:
    """Remove a table that ``stored`` wrote in this run and that nothing reads any more."""
    _remove(df.sparkSession, _written.pop(df))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, longer where ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def parquet_files(df: DataFrame) -> list[str] | None:
    """Names of the Parquet files that ``df`` is read from, or None unless it is just their rows, each once."""
    if not df._jdf.queryExecution().analyzed().children().isEmpty():
        return None
    try:
        place = df.metadataColumn("_metadata")
        rows = df.select(place["file_path"].alias("name"), place["row_index"].alias("at"))
    except AnalysisException:
        return None
    files = rows.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("last")).collect()
    return sorted(f["name"] for f in files) if all(f["n"] == f["last"] + 1 for f in files) else None


def join_uneven(rows: DataFrame, classes: DataFrame, key: str, n: str) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key``, where few keys may hold most rows.

    ``n`` is the number of rows of each key. Fewer than 1,000 keys can each hold over a
    thousandth of all rows; those are broadcast, so their rows stay where they are. The other
    keys grow with the rows and are merged, which keeps them off the driver.
    """
    share = (classes.agg(F.sum(n)).first()[0] or 0) / 1000
    heavy, others = F.broadcast(classes.where(F.col(n) > share)), classes.where(F.col(n) <= share)
    return rows.join(heavy, key).unionByName(rows.join(heavy.select(key), key, "left_anti").join(others.hint("merge"), key))


def training_rows(doc_id: str, parts: int, held_out: int):
    """True for rows a model may learn from: all but the share whose id hashes to ``held_out``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts != held_out, F.lit(True))
