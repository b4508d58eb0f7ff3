"""Declared schemas of the raw input tables.

Reading with a declared schema keeps types stable (ids are longs, codes ints,
money doubles, dates dates) whatever the files carry, and lets Spark prune to
the declared columns at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, D, S, DT = LongType(), IntegerType(), DoubleType(), StringType(), DateType()

# Accounting measures read from the annual company file, in millions.
FUNDA_MEASURES = [
    "seq", "ceq", "at", "lt", "txditc", "txdb", "itcb", "pstkrv", "pstkl", "pstk",
    "capx", "oancf", "sale", "cogs", "xint", "xsga",
]

SCHEMAS: dict[str, StructType] = {
    "msf_v2": _schema(
        ("permno", L), ("permco", L), ("mthcaldt", DT), ("mthret", D), ("mthretx", D),
        ("mthprc", D), ("shrout", D),
    ),
    "dsf_v2": _schema(("permno", L), ("permco", L), ("dlycaldt", DT), ("dlyret", D)),
    "stksecurityinfohist": _schema(
        ("permno", L), ("secinfostartdt", DT), ("secinfoenddt", DT), ("siccd", I),
        ("primaryexch", S), ("sharetype", S), ("securitytype", S), ("securitysubtype", S),
        ("usincflg", S), ("issuertype", S), ("conditionaltype", S), ("tradingstatusflg", S),
        ("issuernm", S),
    ),
    "funda": _schema(
        ("gvkey", S), ("datadate", DT), ("fyear", I), ("indfmt", S), ("datafmt", S),
        ("consol", S), ("curcd", S), ("popsrc", S), *[(m, D) for m in FUNDA_MEASURES],
    ),
    "ccmxpf_linktable": _schema(
        ("gvkey", S), ("linkprim", S), ("liid", S), ("linktype", S), ("lpermno", L),
        ("lpermco", L), ("linkdt", DT), ("linkenddt", DT),
    ),
    "msf": _schema(
        ("permno", L), ("permco", L), ("date", DT), ("ret", D), ("retx", D), ("shrout", D),
        ("prc", D),
    ),
    "msenames": _schema(
        ("permno", L), ("namedt", DT), ("nameendt", DT), ("shrcd", I), ("exchcd", I),
    ),
    "msedelist": _schema(("permno", L), ("dlstdt", DT), ("dlstcd", I), ("dlret", D)),
    "ff_monthly_raw": _schema(
        ("period", S), ("mkt_rf", D), ("smb", D), ("hml", D), ("rmw", D), ("cma", D), ("rf", D),
    ),
    "ff_daily_raw": _schema(("date", DT), ("mkt_rf", D), ("smb", D), ("hml", D), ("rf", D)),
    "q_factors_raw": _schema(
        ("year", I), ("month", I), ("R_F", D), ("R_MKT", D), ("R_ME", D), ("R_IA", D),
        ("R_ROE", D), ("R_EG", D),
    ),
    "macro_raw": _schema(
        ("yyyymm", I), ("index_level", S), ("d12", D), ("e12", D), ("bm", D), ("tbl", D),
        ("aaa", D), ("baa", D), ("lty", D), ("ntis", D), ("infl", D), ("ltr", D), ("svar", D),
    ),
}

RAW_TABLES = tuple(SCHEMAS)
