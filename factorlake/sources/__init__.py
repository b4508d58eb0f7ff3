"""Sources and sinks: declared schemas, raw-table, JDBC and CSV readers, and the table store."""

from factorlake.sources.database import read_database, read_database_partitioned
from factorlake.sources.raw import RawTables, read_raw, stream_raw
from factorlake.sources.schemas import SCHEMAS
from factorlake.sources.store import TableStore, default_store, export_csv, materialize, shared_root

__all__ = [
    "SCHEMAS",
    "RawTables",
    "TableStore",
    "default_store",
    "export_csv",
    "materialize",
    "read_database",
    "read_database_partitioned",
    "read_raw",
    "shared_root",
    "stream_raw",
]
