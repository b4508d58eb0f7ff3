"""Stacking of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stack(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name, padding absent columns with NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
