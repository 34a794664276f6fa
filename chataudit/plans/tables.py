"""Access to a folder of tables stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chataudit.session import prepare, table_path
from chataudit.sources.logs import read_table, with_defaults


class Tables:
    """Typed, default-filled DataFrames over one folder of tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder

    def path(self, table: str) -> str:
        return table_path(self.folder, table)

    def raw(self, table: str) -> DataFrame:
        """The table with its declared schema, values exactly as stored."""
        return read_table(self.spark, self.path(table), table)

    def get(self, table: str) -> DataFrame:
        """The table with absent values replaced by their defaults."""
        return with_defaults(self.raw(table), table)

    @property
    def requests(self) -> DataFrame:
        return self.get("client_req_log")

    @property
    def messages(self) -> DataFrame:
        return self.get("message_log")

    @property
    def subscriptions(self) -> DataFrame:
        return self.get("subscription_log")

    @property
    def accounts(self) -> DataFrame:
        return self.get("account_log")

    @property
    def incidents(self) -> DataFrame:
        return self.get("incident_log")

    @property
    def exports(self) -> DataFrame:
        return self.get("export_job_log")

    @property
    def directory(self) -> DataFrame:
        return self.get("user_directory")

    @property
    def policies(self) -> DataFrame:
        return self.get("retention_policies")
