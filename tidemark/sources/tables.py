"""Batch reads of the stored tables.

Every table lives as `<folder>/<name>.parquet`.  Reads are plain Parquet scans,
so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name.

    Event times, dates and instants in these tables are UTC, so reading pins
    the session time zone to UTC before any of them is interpreted.
    """
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def change_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The change topic as delivered: one row per delivery, copies included."""
    return read_table(spark, folder, "cdc_messages")


def change_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded envelopes from earlier exports, with their export position `seq`."""
    return read_table(spark, folder, "change_archive")


def stored_target(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed user target as it stands before a run."""
    return read_table(spark, folder, "users_current")


def country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_dim")


def email_domain_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "email_domains")


def dead_letter_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dead_letter_log")


def event_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_files")
