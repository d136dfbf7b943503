"""Ad KPIs: per-event flags and the reports that sum them.

Two rule sets exist.  ``report`` is the one the dimension reports use;
``strict`` is the regional core report, which counts only processing nodes 1-3
as requests, requires a bid for a win and charges spend on wins only.
``compat=True`` reproduces the report that ignored the order id when counting
wins.

A report is one ``groupBy``: Spark aggregates partially inside each scan task
and shuffles only one row per group and task, so a hot region or app does not
concentrate rows in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAG_COLUMNS = (
    "requests", "valid_requests", "ad_requests", "bids", "wins", "impressions", "clicks",
)
REPORT_COLUMNS = (
    "requests", "valid_requests", "ad_requests", "bids", "wins", "win_rate",
    "impressions", "clicks", "click_rate", "spend", "cost",
)
STRICT_REPORT_COLUMNS = (
    "requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids", "wins",
    "spend", "cost",
)


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def kpi_flag_columns(rules: str = "report", compat: bool = False) -> dict[str, Column]:
    """Column expressions of the seven flags and two amounts for a rule set.

    Amounts follow the rule set: ``report`` carries the raw ``winprice`` and
    ``adpayment`` of every billable event (reports divide the sums by 1000);
    ``strict`` carries them divided by 1000 on wins only.
    """
    if rules not in ("report", "strict"):
        raise ValueError("rules must be 'report' or 'strict'")
    mode = F.col("requestmode")
    node = F.col("processnode")
    effective = F.col("iseffective") == 1
    billable = effective & (F.col("isbilling") == 1)
    bid = billable & (F.col("isbid") == 1)
    has_order = F.col("adorderid") != 0
    if rules == "report":
        requests = (mode == 1) & (node >= 1)
        valid = (mode == 1) & (node >= 2)
        win = billable & (F.col("iswin") == 1)
        if not compat:
            win = win & has_order
        charged = billable
        spend = F.when(charged, F.col("winprice")).otherwise(F.lit(0.0))
        cost = F.when(charged, F.col("adpayment")).otherwise(F.lit(0.0))
    else:
        requests = (mode == 1) & node.isin(1, 2, 3)
        valid = (mode == 1) & node.isin(2, 3)
        win = bid & (F.col("iswin") == 1) & has_order
        spend = F.when(win, F.col("winprice") / 1000.0).otherwise(F.lit(0.0))
        cost = F.when(win, F.col("adpayment") / 1000.0).otherwise(F.lit(0.0))
    return {
        "requests": _flag(requests),
        "valid_requests": _flag(valid),
        "ad_requests": _flag((mode == 1) & (node == 3)),
        "bids": _flag(bid),
        "wins": _flag(win),
        "impressions": _flag((mode == 2) & effective),
        "clicks": _flag((mode == 3) & effective),
        "spend_amount": spend,
        "cost_amount": cost,
    }


def with_kpi_flags(log: DataFrame, rules: str = "report", compat: bool = False) -> DataFrame:
    """The log with flag and amount columns added (nulls already filled)."""
    flags = kpi_flag_columns(rules, compat)
    return log.withColumns(flags)


def event_kpi_flags(log: DataFrame, rules: str = "report", compat: bool = False) -> DataFrame:
    """One row per event: ``sessionid``, the seven flags and the two amounts."""
    flags = kpi_flag_columns(rules, compat)
    return log.select("sessionid", *[c.alias(n) for n, c in flags.items()])


# Prices below this are summed as exact decimals; 100 billion of them fit one total.
EXACT_BELOW = 1e9


def money_total(amount: Column) -> Column:
    """Total of amounts in thousandths, in currency units.

    Decimal sums do not depend on the order of the rows.  Larger amounts, NaN
    and infinities are summed as doubles beside them.
    """
    exact = F.sum(F.when(F.abs(amount) < EXACT_BELOW, amount.try_cast("decimal(38,18)")))
    other = F.sum(F.when(F.abs(amount) >= EXACT_BELOW, amount))
    zero = F.lit(0.0)
    return F.coalesce((exact / 1000).cast("double"), zero) + F.coalesce(other / 1000.0, zero)


def kpi_aggregates(rules: str = "report") -> list[Column]:
    """Aggregate expressions over flagged rows."""
    spend, cost = F.col("spend_amount"), F.col("cost_amount")
    if rules == "strict":
        # The flagged amounts are already divided and no longer exact.
        won = F.col("wins") == 1
        spend, cost = F.when(won, F.col("winprice")), F.when(won, F.col("adpayment"))
    return [
        *[F.sum(name).alias(name) for name in FLAG_COLUMNS],
        money_total(spend).alias("spend"),
        money_total(cost).alias("cost"),
    ]


def finish_report(agg: DataFrame, dims: Sequence[str], rules: str = "report") -> DataFrame:
    """Order the report columns and derive the rates."""
    if rules == "strict":
        return agg.select(*dims, *STRICT_REPORT_COLUMNS)
    return agg.select(
        *dims,
        "requests", "valid_requests", "ad_requests", "bids", "wins",
        F.try_divide(F.col("wins").cast("double"), F.col("bids")).alias("win_rate"),
        "impressions", "clicks",
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions")).alias("click_rate"),
        "spend", "cost",
    )


def kpi_report(
    log: DataFrame, dims: Sequence[str], rules: str = "report", compat: bool = False
) -> DataFrame:
    """KPI report grouped by ``dims``.

    ``report`` rules give requests, valid and ad requests, bids, wins, the
    win rate, impressions, clicks, the click rate and spend and cost in
    currency units.  ``strict`` gives the nine sums without rates.  Rates are
    null when their divisor is 0.
    """
    flagged = with_kpi_flags(log, rules, compat)
    agg = flagged.groupBy(*dims).agg(*kpi_aggregates(rules))
    return finish_report(agg, dims, rules)


def region_counts(log: DataFrame) -> DataFrame:
    """``(provincename, cityname, ct)``: events per province and city."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))
