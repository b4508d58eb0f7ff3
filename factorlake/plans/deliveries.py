"""Import of delivered stock files, with unreadable lines kept aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake.sources.csv import read_checked_csv
from factorlake.sources.schemas import SCHEMAS
from factorlake.sources.store import TableStore


def import_stock_file(spark: SparkSession, path: str, store: TableStore, table: str = "msf") -> DataFrame:
    """Load the monthly stock file at ``path``, headed CSV with the columns of raw table ``table``.

    Readable lines replace table ``<table>_delivered``; the others, with their reason, replace the
    side table ``<table>_quarantine``. Returns both, one row per line: nothing is lost on the way.
    """
    lines = read_checked_csv(spark, path, SCHEMAS[table])
    loaded = store.write(f"{table}_delivered", lines.where("reason IS NULL").drop("reason", "line"))
    kept_aside = store.write(f"{table}_quarantine", lines.where("reason IS NOT NULL").select("reason", "line"))
    return loaded.unionByName(kept_aside, allowMissingColumns=True)
