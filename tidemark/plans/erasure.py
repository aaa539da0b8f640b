"""Erasure of deleted users' personal data from every store that still names them."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import redact
from tidemark.plans.merges import TOPIC_INTO_TARGET_SQL, topic_into_target
from tidemark.schemas import TARGET_COLUMNS
from tidemark.session import run_folder
from tidemark.sinks.keyed_table import write_table
from tidemark.sinks.staging import stage
from tidemark.sources import tables

#: Stores of messages: the column that names a record, and the texts that may name users.
TEXT_STORES = {"cdc_messages": ("msg_offset", ("value", "msg_key")), "dead_letter_log": ("dl_id", ("raw",)), "event_files": ("file_path", ("body",))}
KEPT_COLUMNS = ("user_id", "is_deleted", "updated_at")
#: Digits of the longest user id, with its sign.
LONGEST_ID = 20

# Executors need no installed copy of the package to redact texts.
cloudpickle.register_pickle_by_value(redact)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def numbers_in(text: Column) -> Column:
    """Every whole number that stands in a text, once, as it is written there; negative ones with and without the sign."""
    text = F.coalesce(text, F.lit(""))
    found = F.array_union(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)), F.regexp_extract_all(text, F.lit("(?<![0-9])-[0-9]+"), F.lit(0)))
    return F.filter(found, lambda n: F.length(n) <= LONGEST_ID)


def mentions(spark: SparkSession, folder: str) -> DataFrame:
    """`store, record, id`: numbers in each record that may be user ids, as text."""
    archive = tables.change_archive(spark, folder)
    found = archive.select(F.lit("change_archive").alias("store"), F.col("seq").cast("string").alias("record"),
                           F.explode(F.array("before.user_id", "after.user_id").cast("array<string>")).alias("id"))
    for store, (record, texts) in TEXT_STORES.items():
        numbers = F.array_distinct(F.flatten(F.array(*[numbers_in(F.col(t)) for t in texts])))
        found = found.unionByName(tables.read_table(spark, folder, store).select(
            F.lit(store).alias("store"), F.col(record).cast("string").alias("record"), F.explode(numbers).alias("id")))
    return found


def redact_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Redact the column `_text` of rows that name users to erase (`_users`), sent by `_sender`."""
    for batch in batches:
        batch["_text"] = [None if text is None else redact.redact_users(text, {int(u) for u in users}, None if pd.isna(sender) else int(sender))
                          for text, users, sender in zip(batch["_text"], batch["_users"], batch["_sender"])]
        yield batch


def redacted_store(store: DataFrame, named: DataFrame, record: str, text: str, sender: Column | None = None) -> DataFrame:
    """A store of messages without the personal fields of the users that `named` lists for each `record`.

    Only records that name such a user pass through Python.
    """
    marked = store.join(named, store[record].cast("string") == named["record"], "left").drop("record")
    whole = marked.filter(F.col("_users").isNull()).select(*store.columns)
    sent = F.lit(None).cast("string") if sender is None else F.when(sender.rlike("^-?[0-9]{1,19}$"), sender)
    touched = marked.filter(F.col("_users").isNotNull()).withColumnRenamed(text, "_text").withColumn("_sender", sent)
    clean = touched.mapInPandas(redact_texts, touched.schema).withColumnRenamed("_text", text)
    return whole.unionByName(clean.select(*store.columns))


def redacted_archive(archive: DataFrame, named: DataFrame) -> DataFrame:
    """The archive without the personal fields of the users that `named` lists for each row."""
    marked = archive.join(named, archive["seq"].cast("string") == named["record"], "left")

    def image(slot: str) -> Column:
        kept = F.col(slot)
        for field in redact.PERSONAL_FIELDS:
            kept = kept.withField(field, F.lit(None).cast("string"))
        return F.when(F.array_contains("_users", F.col(slot)["user_id"]), kept).otherwise(F.col(slot)).alias(slot)

    return marked.select(*[image(c) if c in ("before", "after") else c for c in archive.columns])


def erase_deleted_users(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Every record that names a deleted user, with the time of the deletion.

    All stores and the target are written anew under `out_folder` (a fresh one by
    default), each under its own name, without these users' names, emails and
    country codes.
    """
    out = out_folder or run_folder(spark, "erased")
    target = stage(spark, topic_into_target(spark, folder), "target-to-erase")
    due = target.filter("is_deleted").select("user_id", F.col("user_id").cast("string").alias("id"), F.col("updated_at").alias("deleted_at"))
    found = stage(spark, mentions(spark, folder).join(due, "id").select("store", "record", "user_id", "deleted_at").distinct(), "records-to-erase")

    def named(store: str) -> DataFrame:
        return found.filter(F.col("store") == store).groupBy("record").agg(F.collect_set("user_id").alias("_users"))

    for store, (record, texts) in TEXT_STORES.items():
        sender = F.col("msg_key") if "msg_key" in texts else None
        write_table(redacted_store(tables.read_table(spark, folder, store), named(store), record, texts[0], sender), f"{out}/{store}.parquet")
    write_table(redacted_archive(tables.change_archive(spark, folder), named("change_archive")), f"{out}/change_archive.parquet")
    blank = [F.col(c) if c in KEPT_COLUMNS else F.when(~F.coalesce("is_deleted", F.lit(False)), F.col(c)).alias(c) for c in TARGET_COLUMNS]
    write_table(target.select(*blank), f"{out}/users_current.parquet")
    return found


_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT '{store}' AS store, CAST({record} AS VARCHAR) AS record, unnest(regexp_extract_all(concat_ws(' ', {', '.join(texts)}), '[0-9]+')) AS id FROM {store}"
    for store, (record, texts) in TEXT_STORES.items())

ERASE_DELETED_USERS_SQL = f"""WITH
  due AS (SELECT user_id, CAST(user_id AS VARCHAR) AS id, updated_at AS deleted_at FROM ({TOPIC_INTO_TARGET_SQL}) WHERE is_deleted),
  mentions AS (
    {_NUMBERS_SQL}
    UNION ALL SELECT 'change_archive', CAST(seq AS VARCHAR), CAST(unnest(["before".user_id, "after".user_id]) AS VARCHAR) FROM change_archive)
SELECT DISTINCT store, record, user_id, deleted_at FROM mentions JOIN due USING (id)"""
