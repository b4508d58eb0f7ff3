"""Market and accounting measures as column expressions.

All of them keep NULL as missing; divisions use ``try_divide`` so a zero
denominator gives NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def percent_to_decimal(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Divide each listed column by 100, each from its own source column."""
    return df.withColumns({c: F.col(c) / F.lit(100.0) for c in cols})


def market_cap_millions(shares_thousands, price) -> Column:
    """Market cap in millions from shares in thousands and a price; a zero cap is NULL."""
    cap = _c(shares_thousands) * F.lit(1000.0) * _c(price) / F.lit(1e6)
    return F.when(cap != 0, cap)


def market_equity_legacy(price, shares) -> Column:
    """abs(price) * shares; a negative price marks a bid-ask midpoint."""
    return F.abs(_c(price)) * _c(shares)


def floor_at(x, floor: float = -1.0) -> Column:
    """``x`` floored at ``floor``; NULL stays NULL (``greatest`` would turn NULL into the floor)."""
    x = _c(x)
    return F.when(x < F.lit(floor), F.lit(floor)).otherwise(x)


def excess_return(ret, rf) -> Column:
    """ret - rf, floored at -1 (a total loss)."""
    return floor_at(_c(ret) - _c(rf), -1.0)


# Exchange names of the primary-exchange codes.
EXCHANGE_NAMES = {"N": "NYSE", "A": "AMEX", "Q": "NASDAQ"}

# Industry names of SIC code ranges, inclusive bounds, in code order.
INDUSTRY_RANGES = [
    (1, 999, "Agriculture"),
    (1000, 1499, "Mining"),
    (1500, 1799, "Construction"),
    (2000, 3999, "Manufacturing"),
    (4000, 4899, "Transportation"),
    (4900, 4999, "Utilities"),
    (5000, 5199, "Wholesale"),
    (5200, 5999, "Retail"),
    (6000, 6799, "Finance"),
    (7000, 8999, "Services"),
    (9000, 9999, "Public"),
]


def exchange_name(primaryexch) -> Column:
    code = _c(primaryexch)
    expr = F
    for k, v in EXCHANGE_NAMES.items():
        expr = expr.when(code == k, F.lit(v))
    return expr.otherwise(F.lit("Other"))


def industry_name(siccd) -> Column:
    code = _c(siccd)
    expr = F
    for lo, hi, name in INDUSTRY_RANGES:
        expr = expr.when(code.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit("Missing"))


def positive_or_null(x) -> Column:
    x = _c(x)
    return F.when(x > 0, x)


def book_equity(seq="seq", ceq="ceq", pstk="pstk", at="at", lt="lt", txditc="txditc",
                txdb="txdb", itcb="itcb", pstkrv="pstkrv", pstkl="pstkl") -> Column:
    """Stockholders' equity (three fallbacks) + deferred taxes - preferred stock; NULL unless > 0."""
    se = F.coalesce(_c(seq), _c(ceq) + _c(pstk), _c(at) - _c(lt))
    dt = F.coalesce(_c(txditc), _c(txdb) + _c(itcb), F.lit(0.0))
    ps = F.coalesce(_c(pstkrv), _c(pstkl), _c(pstk), F.lit(0.0))
    return positive_or_null(se + dt - ps)


def book_equity_legacy(seq="seq", txditc="txditc", pstkrv="pstkrv", pstkl="pstkl", pstk="pstk") -> Column:
    """seq + deferred taxes - preferred stock, requiring ``seq``; NULL unless > 0."""
    ps = F.coalesce(_c(pstkrv), _c(pstkl), _c(pstk), F.lit(0.0))
    return positive_or_null(_c(seq) + F.coalesce(_c(txditc), F.lit(0.0)) - ps)


def operating_profitability(sale="sale", cogs="cogs", xsga="xsga", xint="xint", be="be") -> Column:
    """(sale - cogs - xsga - xint) / be; a missing cost counts as 0; NULL without sale or be."""
    costs = F.coalesce(_c(cogs), F.lit(0.0)) + F.coalesce(_c(xsga), F.lit(0.0)) + F.coalesce(_c(xint), F.lit(0.0))
    op = F.try_divide(_c(sale) - costs, _c(be))
    return F.when(_c(sale).isNotNull() & _c(be).isNotNull(), op)


def safe_log(x) -> Column:
    """Natural log of positive values; NULL for zero, negative or NULL input."""
    x = _c(x)
    return F.when(x > 0, F.log(x))
