"""Intermediate results written once and read by several later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_folder


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a fresh folder under the checkpoint root and return it read back.

    Used where a plan has several consumers of an expensive input (the JSON
    parse of the topic): Catalyst optimizes each consumer separately and would
    compute the input once per consumer.  Reading the written Parquet also
    cuts the lineage, so a lost executor costs a re-read of the staged files
    instead of a re-parse of the topic.
    """
    path = run_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
