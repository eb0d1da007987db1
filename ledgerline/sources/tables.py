"""Typed access to the ledger tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), schemas.TABLES[name])


@dataclass(frozen=True)
class Tables:
    """Lazy handles on every table of one ledger folder."""

    spark: SparkSession
    data_dir: str

    def _get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def invoices(self) -> DataFrame:
        return self._get("invoices")

    @property
    def billing_clients(self) -> DataFrame:
        return self._get("billing_clients")

    @property
    def coop_starts(self) -> DataFrame:
        return self._get("coop_starts")

    @property
    def paid_marks(self) -> DataFrame:
        return self._get("paid_marks")

    @property
    def bank_lines(self) -> DataFrame:
        return self._get("bank_lines")

    @property
    def time_logs(self) -> DataFrame:
        return self._get("time_logs")

    @property
    def issuer_profile(self) -> DataFrame:
        return self._get("issuer_profile")
