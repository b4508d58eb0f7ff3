"""Named Parquet tables below one folder, written with plain Spark writes.

Each write makes a new folder ``<root>/<table>/version=<name>``, which counts once
Spark has marked it with ``_SUCCESS``. A write that stops midway is therefore never
seen, a rerun simply replaces it, and no folder of an earlier run is touched.

Three layouts serve three uses. A plain table is read as a whole. A table in buckets
of a key is joined, grouped and windowed by that key without a shuffle. A table split
into years takes new versions of single years: ``replace_years`` writes those years
only, and a read takes the newest folder of each year.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

YEAR = "in_year"
KEY_SLICE = "key_slice"
SOME_YEARS = ".years"
BUCKETS = ".buckets-"


def new_version() -> str:
    """A unique, time-ordered name for a new folder."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _children(self, path: str) -> list:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return list(fs.listStatus(folder)) if fs.exists(folder) else []

    def _current(self, table: str) -> list[str]:
        """The finished folder that holds the whole table, then later ones with some of its years, by the file system's clock."""
        finished = []
        for version in self._children(f"{self.root}/{table}"):
            name = version.getPath().getName()
            for f in self._children(f"{self.root}/{table}/{name}"):
                if f.getPath().getName() == "_SUCCESS":
                    finished.append((f.getModificationTime(), name))
        names = [name for _, name in sorted(finished)]
        whole = [i for i, name in enumerate(names) if not name.endswith(SOME_YEARS)]
        return [f"{self.root}/{table}/{name}" for name in names[whole[-1]:]] if whole else []

    def _new_path(self, table: str, layout: str = "") -> str:
        return f"{self.root}/{table}/version={new_version()}{layout}"

    def _write_years(self, df: DataFrame, path: str, mode: str, date: str) -> None:
        rows = df.withColumn(YEAR, F.year(date)) if YEAR not in df.columns else df
        if YEAR not in df.columns:  # rebalancing gives each year few files and splits a crowded year over several tasks
            rows = rows.hint("rebalance", YEAR)
        rows.write.mode(mode).partitionBy(YEAR).parquet(path)
        if not any(f.isDirectory() for f in self._children(path)):
            df.limit(0).write.mode("append").parquet(path)  # no rows, no year folder: keep the columns

    def _bucketed(self, path: str) -> DataFrame:
        """A bucketed version as a table that knows its buckets; only the session's catalog entry is made and dropped."""
        key, _, buckets = path.rsplit(BUCKETS, 1)[1].rpartition("-")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema)
        name = f"buckets_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
        df = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return df

    def tables(self) -> list[str]:
        """Names of the tables that can be read."""
        names = [f.getPath().getName() for f in self._children(self.root)]
        return sorted(n for n in names if self._current(n))

    def exists(self, table: str) -> bool:
        return bool(self._current(table))

    def write(self, table: str, df: DataFrame, by_year: str | None = None, by_key: Sequence[str] = (), counted: Observation | None = None) -> DataFrame:
        """Replace ``table`` by ``df`` and return the stored table.

        ``by_year`` names the date that splits it into years. ``by_key`` names the columns that sort it,
        the first of which also puts it in buckets, one for each shuffle partition of the session.
        ``counted`` gets the number of rows written, ``num_rows``.
        """
        buckets = self.spark.conf.get("spark.sql.shuffle.partitions")
        if by_key:
            df = df.repartition(int(buckets), by_key[0])
        if counted is not None:  # above the last shuffle, so that a repeated task counts once
            df = df.observe(counted, F.count(F.lit(1)).alias("num_rows"))
        if by_key:
            name = f"buckets_{uuid.uuid4().hex}"
            path = self._new_path(table, f"{BUCKETS}{by_key[0]}-{buckets}")
            df.write.bucketBy(int(buckets), by_key[0]).sortBy(*by_key).option("path", path).saveAsTable(name)
            self.spark.sql(f"DROP TABLE {name}")
        elif by_year:
            self._write_years(df, self._new_path(table), "errorifexists", by_year)
        else:
            df.write.parquet(self._new_path(table))
        return self.read(table)

    def append(self, table: str, df: DataFrame, by_year: str | None = None) -> None:
        """Add the rows of ``df`` as they are; the first append creates the table."""
        path = (self._current(table) or [self._new_path(table)])[0]
        if by_year:
            self._write_years(df, path, "append", by_year)
        else:
            df.write.mode("append").parquet(path)

    def replace_years(self, table: str, df: DataFrame, date: str, years: Collection[int]) -> None:
        """Replace the rows of ``years`` by ``df``, whose ``date`` lies in them; other years are not rewritten.

        The first call creates the table, and splits one that was not stored by years. Rows from ``by_years`` are
        written as they lie.
        """
        current = self._current(table)
        if not current or not any(f.getPath().getName().startswith(f"{YEAR}=") for f in self._children(current[0])):
            if current:
                kept = self.read(table)
                df = kept.where(~F.year(date).isin(list(years))).unionByName(df.select(kept.columns))
            self._write_years(df, self._new_path(table), "errorifexists", date)
            return
        path = self._new_path(table, SOME_YEARS)
        self._write_years(df, path, "errorifexists", date)
        written = {f.getPath().getName() for f in self._children(path)}
        for year in years:
            if f"{YEAR}={year}" not in written:  # a year without rows left takes the place of the old one too
                df.limit(0).write.parquet(f"{path}/{YEAR}={year}")

    def by_years(self, df: DataFrame, date: str, key: str, years: Collection[int]) -> DataFrame:
        """``df`` in one shuffle that serves both grouping by ``key`` and date and the folders of ``replace_years``.

        Each year is cut into as many slices of keys as give every shuffle partition one.
        """
        slices = -(-int(self.spark.conf.get("spark.sql.shuffle.partitions")) // max(len(years), 1))
        placed = df.withColumns({YEAR: F.year(date), KEY_SLICE: F.pmod(F.xxhash64(key), F.lit(slices))})
        return placed.repartition(YEAR, KEY_SLICE)

    def read(self, table: str, years: Collection[int] | None = None) -> DataFrame:
        """The rows of ``table``; of one split into years, only ``years`` if given."""
        current = self._current(table)
        if not current:
            raise ValueError(f"table {table!r} has no finished version under {self.root}")
        if BUCKETS in current[0]:
            return self._bucketed(current[0])
        if len(current) == 1:
            df = self.spark.read.parquet(current[0])
        else:
            newest = {f.getPath().getName(): f"{path}/{f.getPath().getName()}" for path in current for f in self._children(path) if f.isDirectory()}
            df = self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*newest.values()).drop("version")
        if years is not None and YEAR in df.columns:
            df = df.where(F.col(YEAR).isin(list(years)))
        return df.drop(YEAR)


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV part files (no index column) and return their folder.

    Each export is a new folder ``<path>/<version>``. The newest finished one takes the place of
    those before, which stay until someone clears them.
    """
    target = f"{path.rstrip('/')}/{new_version()}"
    df.write.option("header", True).csv(target)
    return target


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's ``spark.checkpoint.dir``.

    Prepared tables, stream checkpoints and stored intermediates live below
    it, so every executor and a restarted driver see the same files.  Only a
    local session may leave it unset; its table warehouse then serves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/factorlake-work"
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once as Parquet in the shared work folder and read it from there.

    Used for an intermediate that a job reads several times (the monthly
    panel, the sort inputs): later stages scan only the columns and rows they
    need, and a lost executor never sends the job back to the raw tables.
    """
    path = f"{shared_root(df.sparkSession)}/factorlake/intermediate/{new_version()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def default_store(spark: SparkSession) -> TableStore:
    """The table store under the shared work folder."""
    return TableStore(spark, f"{shared_root(spark)}/factorlake/tables")
