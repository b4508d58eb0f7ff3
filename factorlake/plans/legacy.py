"""Legacy-layout three-factor construction (buy-and-hold weights).

Security months come from the legacy stock file screened on share and
exchange codes, returns are compounded with same-month delisting returns,
market equity is consolidated per company, and weights are the cap entering
July grown by price-only returns through the formation year.  Portfolios are
formed each June on NYSE breakpoints with ties going to the lower bucket.

Plan shape: repeated rows are dropped with a partial aggregate before the
first shuffle, then the unique rows are partitioned by ``permno`` once for
the name-history join, the delisting join and the weight windows.  Share-class consolidation needs company-month groups; it is a
partial-then-final aggregate per (permco, month) joined back, so a company
with very many share classes adds rows to one group of one month only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import date_range, formation_month, formation_year, month_end
from factorlake.functions.measures import market_equity_legacy
from factorlake.operators.aggregates import pivot_cells
from factorlake.operators.intervals import interval_join
from factorlake.operators.portfolios import assign_from_edges, attach_breakpoints, breakpoints
from factorlake.plans.fundamentals import LEGACY_ACCOUNTS_CTES, latest_report_year, legacy_accounts, link_legacy_reports
from factorlake.plans.links import primary_links
from factorlake.sources.raw import RawTables
from factorlake.sources.store import materialize

LEGACY_PANEL_START = "1959-01-01"
LEGACY_PANEL_END = "2024-06-30"
CELLS = ["BH", "BL", "BM", "SH", "SL", "SM"]


def legacy_common_stocks(names: DataFrame) -> DataFrame:
    """Name-history intervals with exchange code 1-3 and share code 10 or 11."""
    return names.where(F.col("exchcd").between(1, 3) & F.col("shrcd").isin(10, 11))


def delisting_returns(msf: DataFrame, delistings: DataFrame) -> DataFrame:
    """Monthly returns compounded with the delisting return of the same calendar month.

    A delisting in a month without a stock row is lost (see ``lost_delistings``).
    """
    dl = delistings.select(F.col("permno"), month_end("dlstdt").alias("jdate"), "dlret")
    rows = msf.withColumn("jdate", month_end("date")).join(dl, ["permno", "jdate"], "left")
    return rows.withColumn(
        "retadj", (1 + F.coalesce(F.col("ret"), F.lit(0.0))) * (1 + F.coalesce(F.col("dlret"), F.lit(0.0))) - 1
    )


def consolidate_share_classes(rows: DataFrame) -> DataFrame:
    """Per (permco, jdate) keep the class(es) with the largest ``me`` and give them the company total.

    Ties all survive; if every ``me`` of a company-month is NULL all rows
    survive with me = 0 (a plain equality would silently drop those rows).
    """
    # A group holds one company's share classes in one month, so a window serves and the rows are planned once.
    company_month = Window.partitionBy("permco", "jdate")
    rows = rows.withColumns({"__max": F.max("me").over(company_month), "__sum": F.sum("me").over(company_month)})
    keep = F.col("__max").isNull() | (F.col("me") == F.col("__max"))
    return rows.where(keep).withColumn("me", F.coalesce(F.col("__sum"), F.lit(0.0))).drop("__max", "__sum")


def buy_and_hold(panel: DataFrame) -> DataFrame:
    """Add ffyear, ffmonth, cumretx, lme and wt per security.

    lme is the previous row's me (me/(1+retx) on a security's first row);
    wt is lme in July, else July's lme times the previous row's running
    product of 1+retx in the formation year; no July row gives NULL.
    """
    df = panel.withColumns({"ffyear": formation_year("jdate"), "ffmonth": formation_month("jdate")})
    by_year = Window.partitionBy("permno", "ffyear").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    gross = 1 + F.col("retx")
    df = df.withColumn("cumretx", F.when(gross.isNotNull(), F.product(gross).over(by_year)))
    by_row = Window.partitionBy("permno").orderBy("date")
    first = F.row_number().over(by_row) == 1
    df = df.withColumn("lme", F.when(first, F.try_divide(F.col("me"), gross)).otherwise(F.lag("me").over(by_row)))
    df = df.withColumn("__lcumretx", F.lag("cumretx").over(by_row))
    year = Window.partitionBy("permno", "ffyear")
    df = df.withColumn("__mebase", F.max(F.when(F.col("ffmonth") == 1, F.col("lme"))).over(year))
    df = df.withColumn(
        "wt", F.when(F.col("ffmonth") == 1, F.col("lme")).otherwise(F.col("__mebase") * F.col("__lcumretx"))
    )
    return df.drop("__lcumretx", "__mebase")


def legacy_panel(msf: DataFrame, names: DataFrame, delistings: DataFrame, start=LEGACY_PANEL_START, end=LEGACY_PANEL_END) -> DataFrame:
    """Company-level monthly panel with retadj, me, wt and cumretx (key: permno, jdate)."""
    stocks = (
        date_range(msf, "date", start, end)
        .select("permno", "permco", "date", "ret", "retx", "shrout", "prc")
        .dropDuplicates(["permno", "date"])
        .repartition("permno")
    )
    nm = legacy_common_stocks(names).select("permno", "namedt", "nameendt", "shrcd", "exchcd")
    rows = interval_join(stocks, nm, "permno", "date", "namedt", "nameendt")
    # A date inside two screened name intervals keeps the latest one.
    pick = Window.partitionBy("permno", "date").orderBy(F.col("namedt").desc(), F.col("nameendt").desc())
    rows = rows.withColumn("__rn", F.row_number().over(pick)).where("__rn = 1").drop("__rn", "namedt", "nameendt")
    rows = delisting_returns(rows, delistings)
    rows = rows.withColumn("me", market_equity_legacy("prc", "shrout"))
    # Consolidation groups by company-month; one repartition by security then
    # serves every weight window (by security, and by security and year).
    rows = consolidate_share_classes(rows).repartition("permno")
    panel = buy_and_hold(rows)
    return panel.select(
        "permno", "date", "jdate", "shrcd", "exchcd", "ffyear", "ffmonth", "retadj", "me", "wt", "cumretx", "lme"
    )


def company_equity(msf: DataFrame) -> DataFrame:
    """Consolidated company cap per surviving share class: (permno, permco, jdate, me)."""
    rows = msf.select("permno", "permco", "date", "prc", "shrout").dropDuplicates(["permno", "date"])
    rows = rows.withColumns({"jdate": month_end("date"), "me": market_equity_legacy("prc", "shrout")})
    return consolidate_share_classes(rows).select("permno", "permco", "jdate", "me")


def june_sort_inputs(panel: DataFrame, linked_reports: DataFrame) -> DataFrame:
    """June rows with the previous December's company cap and the reports linked on that June."""
    june = panel.where(F.month("jdate") == 6).select("permno", "jdate", "exchcd", "shrcd", "me")
    december = panel.where(F.month("jdate") == 12).select(
        "permno", (F.year("jdate") + 1).alias("__year"), F.col("me").alias("dec_me")
    )
    rows = june.withColumn("__year", F.year("jdate")).join(december, ["permno", "__year"]).drop("__year")
    rows = rows.join(linked_reports.select("permno", "jdate", "gvkey", "be", "count"), ["permno", "jdate"])
    rows = rows.withColumn("beme", F.try_divide(F.col("be") * F.lit(1000.0), F.col("dec_me")))
    return rows.select("permno", "gvkey", "jdate", "exchcd", "shrcd", "me", "dec_me", "be", "count", "beme")


# Letters of the size (small, big) and value (low, medium, high) buckets, in label order.
SIZE_LETTERS = ["S", "B"]
VALUE_LETTERS = ["L", "M", "H"]


def letter(label, letters) -> "F.Column":
    """The letter of an integer label 1..len(letters); NULL for a NULL label."""
    expr = F
    for i, name in enumerate(letters, start=1):
        expr = expr.when(label == i, F.lit(name))
    return expr


def legacy_assignments(inputs: DataFrame) -> DataFrame:
    """June size (S/B) and value (L/M/H) letters on NYSE breakpoints; ties go to the lower bucket."""
    eligible = (F.col("beme") > 0) & (F.col("me") > 0) & (F.col("count") >= 1)
    rows = inputs.withColumn("posbm", F.when(eligible, 1).otherwise(0).cast("int"))
    bps = breakpoints(
        rows, ["jdate"], {"__sz": ("me", [0.5]), "__bm": ("beme", [0.3, 0.7])}, eligible & (F.col("exchcd") == 1)
    )
    rows = attach_breakpoints(rows, bps, ["jdate"])
    pos = F.col("posbm") == 1
    size_label = assign_from_edges(F.col("me"), F.col("__sz"), upper_ties=False)
    value_label = assign_from_edges(F.col("beme"), F.col("__bm"), upper_ties=False)
    rows = rows.withColumns({
        "szport": F.when(pos, letter(size_label, SIZE_LETTERS)),
        "bmport": F.when(pos & (F.col("beme") >= 0), letter(value_label, VALUE_LETTERS)),
    })
    rows = rows.withColumn("nonmissport", F.when(F.col("bmport").isNotNull(), 1).otherwise(0).cast("int"))
    return rows.select("permno", "jdate", "gvkey", "szport", "bmport", "posbm", "nonmissport")


def hold_legacy(panel: DataFrame, assignments: DataFrame) -> DataFrame:
    """Monthly rows with the letters formed the June that opens their formation year.

    Letters formed in June of year y apply to July y through June y+1, the
    months whose ``ffyear`` is y.  Held rows need wt > 0, an eligible
    assignment with a value letter, and share code 10 or 11.
    """
    letters = assignments.select(
        "permno", F.year("jdate").alias("ffyear"), "szport", "bmport", "posbm", "nonmissport"
    )
    held = panel.join(letters, ["permno", "ffyear"], "left")
    return held.where(
        (F.col("wt") > 0) & (F.col("posbm") == 1) & (F.col("nonmissport") == 1) & F.col("shrcd").isin(10, 11)
    ).withColumn("cell", F.concat("szport", "bmport"))


def legacy_factor_table(held: DataFrame) -> DataFrame:
    both = F.col("retadj").isNotNull() & F.col("wt").isNotNull()
    vw = F.try_divide(F.sum(F.when(both, F.col("retadj") * F.col("wt"))), F.sum(F.when(both, F.col("wt"))))
    cells = pivot_cells(held, ["jdate"], "cell", vw, CELLS)
    c = F.col
    out = cells.select(
        c("jdate").alias("date"), *[c(x) for x in CELLS],
        ((c("SH") + c("BH")) / 2).alias("WH"),
        ((c("SL") + c("BL")) / 2).alias("WL"),
    ).withColumn("WHML", c("WH") - c("WL"))
    out = out.withColumns({
        "WB": (c("BL") + c("BM") + c("BH")) / 3,
        "WS": (c("SL") + c("SM") + c("SH")) / 3,
    }).withColumn("WSMB", c("WS") - c("WB"))
    return out.select("date", *CELLS, "WH", "WL", "WHML", "WB", "WS", "WSMB")


def legacy_count_table(held: DataFrame) -> DataFrame:
    counts = pivot_cells(held, ["jdate"], "cell", F.count("retadj"), CELLS)
    c = F.col
    out = counts.select(
        c("jdate").alias("date"), *[c(x) for x in CELLS],
        (c("SH") + c("BH")).alias("H"),
        (c("SL") + c("BL")).alias("L"),
    ).withColumn("HML", c("H") + c("L"))
    out = out.withColumns({"B": c("BL") + c("BM") + c("BH"), "S": c("SL") + c("SM") + c("SH")})
    out = out.withColumn("SMB", c("S") + c("B")).withColumn("TOTAL", c("S") + c("B"))
    return out.select("date", *CELLS, "H", "L", "HML", "B", "S", "SMB", "TOTAL")


# -- jobs over a data folder ---------------------------------------------
def _panel(raw: RawTables) -> DataFrame:
    return legacy_panel(raw.msf, raw.msenames, raw.msedelist)


def _inputs(raw: RawTables):
    """The legacy panel and its June sort inputs, stored once: both are read several times."""
    panel = materialize(_panel(raw))
    linked = link_legacy_reports(legacy_accounts(raw.funda), primary_links(raw.ccmxpf_linktable, "B"), latest_report_year(raw.funda))
    return panel, materialize(june_sort_inputs(panel, linked))


def crsp_monthly_legacy(spark: SparkSession, root: str) -> DataFrame:
    return _panel(RawTables(spark, root)).drop("lme")


def delisting_adjusted_returns(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    msf = raw.msf.select("permno", "date", "ret").dropDuplicates(["permno", "date"])
    return delisting_returns(msf, raw.msedelist).select("permno", "jdate", "ret", "dlret", "retadj")


def company_market_equity(spark: SparkSession, root: str) -> DataFrame:
    return company_equity(RawTables(spark, root).msf)


def buy_and_hold_weights(spark: SparkSession, root: str) -> DataFrame:
    return _panel(RawTables(spark, root)).select("permno", "jdate", "ffyear", "ffmonth", "lme", "wt")


def legacy_june_sort_variables(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(RawTables(spark, root))[1]


def legacy_portfolio_assignments(spark: SparkSession, root: str) -> DataFrame:
    return legacy_assignments(_inputs(RawTables(spark, root))[1])


def _held(spark: SparkSession, root: str) -> DataFrame:
    panel, inputs = _inputs(RawTables(spark, root))
    return hold_legacy(panel, legacy_assignments(inputs))


def ff3_factors_legacy(spark: SparkSession, root: str) -> DataFrame:
    return legacy_factor_table(_held(spark, root))


def legacy_firm_counts(spark: SparkSession, root: str) -> DataFrame:
    return legacy_count_table(_held(spark, root))


# -- reference SQL (DuckDB) ------------------------------------------------

LEGACY_PANEL_CTES = """
lstocks AS (
  SELECT DISTINCT permno, permco, date, ret, retx, shrout, prc FROM msf
  WHERE date BETWEEN DATE '1959-01-01' AND DATE '2024-06-30'
),
lnames AS (SELECT * FROM msenames WHERE exchcd BETWEEN 1 AND 3 AND shrcd IN (10, 11)),
lmatched AS (
  SELECT s.*, n.shrcd, n.exchcd,
         row_number() OVER (PARTITION BY s.permno, s.date ORDER BY n.namedt DESC, n.nameendt DESC) AS rn
  FROM lstocks s JOIN lnames n ON n.permno = s.permno AND s.date BETWEEN n.namedt AND n.nameendt
),
ladj AS (
  SELECT m.permno, m.permco, m.date, m.retx, m.shrcd, m.exchcd, last_day(m.date) AS jdate,
         (1 + coalesce(m.ret, 0)) * (1 + coalesce(d.dlret, 0)) - 1 AS retadj, abs(m.prc) * m.shrout AS me0
  FROM lmatched m LEFT JOIN msedelist d ON d.permno = m.permno AND last_day(d.dlstdt) = last_day(m.date)
  WHERE m.rn = 1
),
lgroups AS (SELECT permco, jdate, max(me0) AS mx, sum(me0) AS sm FROM ladj GROUP BY permco, jdate),
lcons AS (
  SELECT a.*, coalesce(g.sm, 0) AS me FROM ladj a JOIN lgroups g USING (permco, jdate)
  WHERE a.me0 = g.mx OR g.mx IS NULL
),
lcal AS (
  SELECT *, CAST(year(jdate - INTERVAL 6 MONTH) AS INTEGER) AS ffyear,
         CAST(month(jdate - INTERVAL 6 MONTH) AS INTEGER) AS ffmonth,
         CASE WHEN retx IS NOT NULL THEN product(1 + retx) OVER (
           PARTITION BY permno, year(jdate - INTERVAL 6 MONTH) ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumretx,
         CASE WHEN row_number() OVER (PARTITION BY permno ORDER BY date) = 1 THEN me / nullif(1 + retx, 0)
              ELSE lag(me) OVER (PARTITION BY permno ORDER BY date) END AS lme
  FROM lcons
),
lpanel AS (
  SELECT permno, date, jdate, shrcd, exchcd, ffyear, ffmonth, retadj, me,
         CASE WHEN ffmonth = 1 THEN lme
              ELSE max(CASE WHEN ffmonth = 1 THEN lme END) OVER (PARTITION BY permno, ffyear)
                   * lag(cumretx) OVER (PARTITION BY permno ORDER BY date) END AS wt,
         cumretx, lme
  FROM lcal
)"""

LEGACY_SORT_CTES = LEGACY_PANEL_CTES + ",\n" + LEGACY_ACCOUNTS_CTES + """,
ljune AS (SELECT permno, jdate, exchcd, shrcd, me FROM lpanel WHERE month(jdate) = 6),
ldec AS (SELECT permno, year(jdate) + 1 AS yr, me AS dec_me FROM lpanel WHERE month(jdate) = 12),
ljv AS (
  SELECT j.permno, r.gvkey, j.jdate, j.exchcd, j.shrcd, j.me, d.dec_me, r.be, r.count,
         r.be * 1000.0 / nullif(d.dec_me, 0) AS beme
  FROM ljune j JOIN ldec d ON d.permno = j.permno AND d.yr = year(j.jdate)
  JOIN linked_reports r ON r.permno = j.permno AND r.jdate = j.jdate
),
lelig AS (SELECT *, CASE WHEN beme > 0 AND me > 0 AND count >= 1 THEN 1 ELSE 0 END AS posbm FROM ljv),
lbp AS (
  SELECT jdate, quantile_cont(me, 0.5) AS sz50, quantile_cont(beme, 0.3) AS bm30, quantile_cont(beme, 0.7) AS bm70
  FROM lelig WHERE exchcd = 1 AND posbm = 1 GROUP BY jdate
),
lassign AS (
  SELECT e.permno, e.jdate, e.gvkey,
         CASE WHEN e.posbm = 1 AND b.sz50 IS NOT NULL THEN CASE WHEN e.me <= b.sz50 THEN 'S' ELSE 'B' END END AS szport,
         CASE WHEN e.posbm = 1 AND b.bm30 IS NOT NULL THEN
           CASE WHEN e.beme <= b.bm30 THEN 'L' WHEN e.beme <= b.bm70 THEN 'M' ELSE 'H' END END AS bmport,
         CAST(e.posbm AS INTEGER) AS posbm
  FROM lelig e LEFT JOIN lbp b USING (jdate)
),
lassigned AS (SELECT *, CAST(CASE WHEN bmport IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS nonmissport FROM lassign),
lheld AS (
  SELECT p.jdate, p.retadj, p.wt, a.szport || a.bmport AS cell
  FROM lpanel p JOIN lassigned a ON a.permno = p.permno AND year(a.jdate) = p.ffyear
  WHERE p.wt > 0 AND a.posbm = 1 AND a.nonmissport = 1 AND p.shrcd IN (10, 11)
),
lcells AS (
  SELECT jdate, cell,
         sum(retadj * wt) FILTER (WHERE retadj IS NOT NULL AND wt IS NOT NULL)
           / nullif(sum(wt) FILTER (WHERE retadj IS NOT NULL AND wt IS NOT NULL), 0) AS vw,
         count(retadj) AS n
  FROM lheld GROUP BY jdate, cell
),
lwide AS (
  SELECT jdate AS date,
         max(vw) FILTER (WHERE cell = 'BH') AS BH, max(vw) FILTER (WHERE cell = 'BL') AS BL,
         max(vw) FILTER (WHERE cell = 'BM') AS BM, max(vw) FILTER (WHERE cell = 'SH') AS SH,
         max(vw) FILTER (WHERE cell = 'SL') AS SL, max(vw) FILTER (WHERE cell = 'SM') AS SM,
         max(n) FILTER (WHERE cell = 'BH') AS nBH, max(n) FILTER (WHERE cell = 'BL') AS nBL,
         max(n) FILTER (WHERE cell = 'BM') AS nBM, max(n) FILTER (WHERE cell = 'SH') AS nSH,
         max(n) FILTER (WHERE cell = 'SL') AS nSL, max(n) FILTER (WHERE cell = 'SM') AS nSM
  FROM lcells GROUP BY jdate
)"""

CRSP_MONTHLY_LEGACY_SQL = "WITH " + LEGACY_PANEL_CTES + """
SELECT permno, date, jdate, shrcd, exchcd, ffyear, ffmonth, retadj, me, wt, cumretx FROM lpanel"""

BUY_AND_HOLD_WEIGHTS_SQL = "WITH " + LEGACY_PANEL_CTES + "\nSELECT permno, jdate, ffyear, ffmonth, lme, wt FROM lpanel"

LEGACY_JUNE_SORT_VARIABLES_SQL = "WITH " + LEGACY_SORT_CTES + "\nSELECT * FROM ljv"

LEGACY_PORTFOLIO_ASSIGNMENTS_SQL = "WITH " + LEGACY_SORT_CTES + """
SELECT permno, jdate, gvkey, szport, bmport, posbm, nonmissport FROM lassigned"""

FF3_FACTORS_LEGACY_SQL = "WITH " + LEGACY_SORT_CTES + """
SELECT date, BH, BL, BM, SH, SL, SM, (SH + BH) / 2 AS WH, (SL + BL) / 2 AS WL,
       (SH + BH) / 2 - (SL + BL) / 2 AS WHML, (BL + BM + BH) / 3 AS WB, (SL + SM + SH) / 3 AS WS,
       (SL + SM + SH) / 3 - (BL + BM + BH) / 3 AS WSMB
FROM lwide"""

LEGACY_FIRM_COUNTS_SQL = "WITH " + LEGACY_SORT_CTES + """
SELECT date, nBH AS BH, nBL AS BL, nBM AS BM, nSH AS SH, nSL AS SL, nSM AS SM,
       nSH + nBH AS H, nSL + nBL AS L, nSH + nBH + nSL + nBL AS HML,
       nBL + nBM + nBH AS B, nSL + nSM + nSH AS S,
       nSL + nSM + nSH + nBL + nBM + nBH AS SMB, nSL + nSM + nSH + nBL + nBM + nBH AS TOTAL
FROM lwide"""

DELISTING_ADJUSTED_RETURNS_SQL = """
WITH m AS (SELECT DISTINCT permno, date, ret FROM msf)
SELECT m.permno, last_day(m.date) AS jdate, m.ret, d.dlret,
       (1 + coalesce(m.ret, 0)) * (1 + coalesce(d.dlret, 0)) - 1 AS retadj
FROM m LEFT JOIN msedelist d ON d.permno = m.permno AND last_day(d.dlstdt) = last_day(m.date)"""

COMPANY_MARKET_EQUITY_SQL = """
WITH m AS (SELECT DISTINCT permno, permco, last_day(date) AS jdate, abs(prc) * shrout AS me FROM msf),
g AS (SELECT permco, jdate, max(me) AS mx, sum(me) AS sm FROM m GROUP BY permco, jdate)
SELECT m.permno, m.permco, m.jdate, coalesce(g.sm, 0) AS me
FROM m JOIN g USING (permco, jdate) WHERE m.me = g.mx OR g.mx IS NULL"""
