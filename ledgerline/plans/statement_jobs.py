"""Jobs checking the statement files: re-sent copies and reference coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import statements as S
from ledgerline.sources.tables import Tables


def run_resent_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.resent_statement_files(Tables(spark, data_dir).bank_lines)


def run_approx_statement_references(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    return S.approx_statement_references(Tables(spark, data_dir).bank_lines, rsd)
