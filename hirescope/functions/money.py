"""Salary expressions: midpoint, US-dollar conversion and the log target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import market

# Exchange rates to US dollars by market code; any other market uses 1.0.
USD_RATES = {"gb": 1.27, "us": 1.00, "in": 0.012}
DEFAULT_RATE = 1.0

# Currency of each market whose salaries the model localizes.
CURRENCIES = {"gb": "GBP", "us": "USD"}


def salary_mid(salary_min: Column | str = "salary_min",
               salary_max: Column | str = "salary_max") -> Column:
    """Exact decimal midpoint; NULL unless both bounds are present."""
    lo = F.col(salary_min) if isinstance(salary_min, str) else salary_min
    hi = F.col(salary_max) if isinstance(salary_max, str) else salary_max
    return ((lo + hi) / F.lit(2)).cast("decimal(13,3)")


def usd_rate(market_code: Column, rates: dict[str, float] | None = None,
             default: float = DEFAULT_RATE) -> Column:
    """Rate for a market code; unknown and NULL codes get ``default``."""
    rates = USD_RATES if rates is None else rates
    expr = None
    for code, rate in rates.items():
        cond = market_code == F.lit(code)
        expr = F.when(cond, F.lit(float(rate))) if expr is None else expr.when(cond, F.lit(float(rate)))
    return F.lit(float(default)) if expr is None else expr.otherwise(F.lit(float(default)))


def salary_usd(mid: Column, market_code: Column, rates: dict[str, float] | None = None) -> Column:
    """Midpoint converted to US dollars as a double."""
    return mid.cast("double") * usd_rate(market_code, rates)


def log_salary(usd: Column) -> Column:
    """The regression target, ln(1 + salary in USD)."""
    return F.log1p(usd)


def with_salary_columns(postings, rates: dict[str, float] | None = None):
    """Rows with both bounds, plus market, midpoint, USD value and log target."""
    code = market(F.col("country"))
    mid = salary_mid()
    return (postings
            .filter(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull())
            .withColumn("market", code)
            .withColumn("salary_mid", mid)
            .withColumn("salary_usd", salary_usd(F.col("salary_mid"), F.col("market"), rates))
            .withColumn("log_salary_usd", log_salary(F.col("salary_usd"))))
