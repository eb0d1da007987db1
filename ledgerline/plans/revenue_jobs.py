"""Jobs over revenue: series, yearly figures, client sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import revenue as R
from ledgerline.plans import DEFAULT_AS_OF
from ledgerline.sources.tables import Tables


def _inv(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).invoices


def run_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_revenue(_inv(spark, data_dir))


def run_quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.quarterly_revenue(_inv(spark, data_dir))


def run_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yearly_revenue(_inv(spark, data_dir))


def run_previous_year_revenue(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.previous_year_revenue(_inv(spark, data_dir), as_of)


def run_current_year_revenue(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.current_year_revenue(_inv(spark, data_dir), as_of)


def run_trailing_month_stats(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return R.trailing_month_stats(R.monthly_revenue(_inv(spark, data_dir)), n)


def run_statistics_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.statistics_report(_inv(spark, data_dir), as_of)


def run_last_months(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    return R.last_months(_inv(spark, data_dir), n)


def run_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 12 months of the monthly series, as printed by the monthly report."""
    return R.last_months(_inv(spark, data_dir), 12)


def run_last_quarters(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    return R.last_quarters(_inv(spark, data_dir), n)


def run_quarterly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 4 quarters of the quarterly series, as printed by the quarterly report."""
    return R.last_quarters(_inv(spark, data_dir), 4)


def run_year_to_date_revenue(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.year_to_date_revenue(_inv(spark, data_dir), as_of)


def run_revenue_by_client_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_by_client_year(_inv(spark, data_dir))


def run_top_clients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.top_clients(t.invoices, t.billing_clients, k)


def run_invoice_amount_quantiles(spark: SparkSession, data_dir: str, eps: float = 0.01) -> DataFrame:
    return R.invoice_amount_quantiles(_inv(spark, data_dir), eps)


def run_rolling_turnover(spark: SparkSession, data_dir: str, months: int = 12, limit: int = R.TURNOVER_LIMIT) -> DataFrame:
    return R.rolling_turnover(_inv(spark, data_dir), months, limit)
