"""Company-to-security links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.sources.raw import RawTables


def primary_links(links: DataFrame, method: str = "A", as_of=None) -> DataFrame:
    """Primary link intervals: (gvkey, permno, linktype, linkprim, linkdt, linkenddt).

    Method ``A`` accepts link types LU and LC, method ``B`` any type starting
    with L; both need ``linkprim`` P or C and a security id.  An open end stays
    NULL (open) unless ``as_of`` is given, which then closes it.
    """
    if method == "A":
        kind = F.col("linktype").isin("LU", "LC")
    elif method == "B":
        kind = F.col("linktype").startswith("L")
    else:
        raise ValueError(f"unknown link method {method!r}")
    out = links.where(kind & F.col("linkprim").isin("P", "C") & F.col("lpermno").isNotNull())
    end = F.col("linkenddt") if as_of is None else F.coalesce(F.col("linkenddt"), F.lit(as_of).cast("date"))
    return out.select("gvkey", F.col("lpermno").alias("permno"), "linktype", "linkprim", "linkdt", end.alias("linkenddt"))


def primary_links_job(spark: SparkSession, root: str, method: str = "A") -> DataFrame:
    return primary_links(RawTables(spark, root).ccmxpf_linktable, method)


# Reference SQL (DuckDB) of method A's primary links, for the tests.
PRIMARY_LINKS_SQL = """
SELECT gvkey, lpermno AS permno, linktype, linkprim, linkdt, linkenddt FROM ccmxpf_linktable
WHERE linkprim IN ('P', 'C') AND lpermno IS NOT NULL AND linktype IN ('LU', 'LC')"""
