"""Quality rules: simple counts of every text and a likelihood ratio against trusted documents.

Words and pairs of neighbouring words are hashed into a fixed number of
buckets.  Their shares among trusted documents and in the whole corpus give
each bucket a log-likelihood ratio, and a document's mean over all its words
and pairs tells whether it reads like the trusted ones.  Everything runs in
DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 8192

#: Trusted documents that the target distribution is taken from, at most; their ids are broadcast.
TRUSTED_DOCUMENTS = 20_000

#: A document stays if its mean log-likelihood ratio is at least this.
THRESHOLD = -0.05

SPACE = " \t\n\x0b\f\r"
WINDOW_WORDS = 5


def words_of(text: Column) -> Column:
    """Words of a text between ASCII white space; none for a null, empty or blank text."""
    body = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(body) > 0, F.split(body, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def _buckets(words: Column) -> Column:
    """Bucket of every word, and of every word with the one after it."""
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(words, lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(single, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def bucket_weights(docs: DataFrame, trusted: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   most_trusted: int = TRUSTED_DOCUMENTS) -> list[float]:
    """Log-likelihood ratio of each bucket: its share in trusted documents over its share in all.

    `trusted` holds ids in its first column.  If they are more than
    `most_trusted`, those with the smallest hashes count.  Counts of the corpus
    cover every document.  Without trusted words all ratios are 0.
    """
    ids = trusted.select(F.col(trusted.columns[0]).alias("id")).filter(F.col("id").isNotNull()).distinct()
    ids = ids.orderBy(F.xxhash64("id"), "id").limit(most_trusted).withColumn("trusted", F.lit(1))
    words = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    counts = (words.join(F.broadcast(ids), "id", "left")
              .select("trusted", F.explode(_buckets(F.col("words"))).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("all"), F.count("trusted").alias("trusted")).collect())
    every, target = sum(r["all"] for r in counts), sum(r["trusted"] for r in counts)
    weights = [0.0] * BUCKETS
    if target:
        for row in counts:
            weights[row["bucket"]] = math.log((row["trusted"] + 1) / (target + BUCKETS)) - math.log(
                (row["all"] + 1) / (every + BUCKETS))
    return weights


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds `n_repeat_words` to `words`: words in windows of five that occur twice or more in the text.

    Most texts repeat no window, which their number of distinct window hashes
    shows.  In the others windows are sorted by hash, so equal ones lie side by side.
    """
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(0))),
                          lambda _, i: F.xxhash64(F.slice("words", i + 1, WINDOW_WORDS)))
    by_hash = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    repeated = F.array_sort(F.transform(F.filter("by_hash", lambda w, i: (
        (w["hash"] == F.get("by_hash", i + 1)["hash"]) | (w["hash"] == F.get("by_hash", i - 1)["hash"]))), lambda w: w["at"]))
    covered = F.aggregate("repeated", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, at: F.struct(
        (s["n"] + at + WINDOW_WORDS - F.greatest(s["end"], at)).alias("n"), (at + WINDOW_WORDS).alias("end")), lambda s: s["n"])
    return (docs.withColumn("windows", windows).withColumn("by_hash", by_hash).withColumn("repeated", repeated)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("windows", "by_hash", "repeated"))


def quality_rules(docs: DataFrame, trusted: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                  threshold: float = THRESHOLD) -> DataFrame:
    """Per document: its counts, `base_failed`, `score` and `kept`.

    Counts are `n_words`, `word_chars` (code points in words), `n_symbols`
    (`#*$%&|<>`), `n_dup_lines` (lines with a word that equal an earlier one)
    and `n_repeat_words` (words in windows of five that occur twice or more).
    A document fails the base rules with under 10 words or if over a fifth of
    its words repeat.  The others stay if their mean log-likelihood ratio is
    `threshold` or more.  A null, empty or blank text has no words and fails.
    Rows with a null or repeated id are judged like any other; other columns
    are ignored.  An empty table gives no rows.
    """
    weights = bucket_weights(docs, trusted, text_col, id_col)
    ratio = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)
    counted = _repeated_words(
        docs.select(F.col(id_col).alias("id"), words_of(text).alias("words"), lines.alias("lines"),
                    F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols")))
    scored = counted.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.aggregate(_buckets(F.col("words")), F.lit(0.0), lambda s, b: s + F.get(ratio, b)).alias("total"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    score = F.col("total") / F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    return scored.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (score >= threshold)).alias("kept"), score.alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document; documents labelled as good are the trusted ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"), labels.filter("quality = 1").select("doc_id"))
