"""Jobs over payment behaviour and the revenue outlook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import forecast
from ledgerline.plans import DEFAULT_AS_OF
from ledgerline.sources.tables import Tables


def run_payment_delay_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return forecast.payment_delay_by_client(t.invoices, t.bank_lines, t.billing_clients)


def run_payment_delay_model(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return forecast.payment_delay_model(t.invoices, t.bank_lines, as_of)


def run_revenue_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, horizon: int = 6) -> DataFrame:
    return forecast.revenue_forecast(Tables(spark, data_dir).invoices, as_of, horizon)
