"""A keyed target kept in ordinary Parquet tables, where an upsert rewrites only the key ranges it changes.

Under its folder a target has three tables:

* `rows`, partitioned by ranges of the key's hash;
* `changes`, partitioned by batch: what arrived since the last merge;
* `staged`, partitioned by merge: rows on their way into `rows`.

Every batch only adds its own rows, so its cost follows the batch.  Readers
see it at once, since `read` merges what is pending.  `merge` rewrites the
ranges that pending changes fall into and leaves the files of all others as
they are.  All writes replace whole partitions, so a repeated batch or merge
changes nothing.  A row wins over another of its key by a total order (version,
tie-breaks, batch), so it does no harm to read a change again that `rows` has
already.  That is also why nothing is lost if a merge stops half-way: until it
is entered in `merges`, its staged rows count as pending.

Readers that run while `merge` replaces a range may have to start again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Ranges of a table.  One range should hold no more than a task can rewrite, so large tables need more.
RANGES = 16

_BATCH, _RANGE, _MERGE, _UP_TO = "_batch", "_range", "_merge", "_up_to"


def write_table(df: DataFrame, path: str) -> None:
    """Write `df` as Parquet to a folder that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)


def write_partitions(df: DataFrame, path: str, column: str, rows_per_file: int = 0) -> None:
    """Write `df` into a Parquet table, replacing the partitions it has rows for and no others.

    A file takes at most `rows_per_file` rows; 0 sets no limit.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", rows_per_file)
     .partitionBy(column).parquet(path))


def partitions(spark: SparkSession, path: str) -> list[int]:
    """The numbers that name the partition folders of a table; none if there is no table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(name.split("=")[1]) for name in names if "=" in name)


class KeyedTable:
    """A table at `root` with one row for each `key`.

    `schema` lists its columns.  Of two rows with one key the greater by the
    columns `order` stays, then the one from the later batch; without `order`
    a later batch always wins.

    With `prepare`, changes come in another shape, `arriving`, and are stored as
    they are; `prepare` makes one row for each key of all that are pending when they
    are read or merged.  That suits batches so small that planning the work takes
    longer than doing it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | T.StructType, key: str = "user_id",
                 order: Sequence[str] = (), ranges: int = RANGES, arriving: T.StructType | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.root, self.key, self.order, self.ranges = spark, root.rstrip("/"), key, tuple(order), ranges
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self._stored = T.StructType([*self.schema.fields, T.StructField(_BATCH, T.LongType())])
        self.arriving, self.prepare = arriving, prepare
        self._appended: set[int] = set()

    def exists(self) -> bool:
        return bool(partitions(self.spark, f"{self.root}/merges"))

    def create(self, rows: DataFrame | None = None) -> bool:
        """Make the table with `rows` (one for each key), or empty; False if it exists already."""
        if self.exists():
            return False
        if rows is not None:
            self._write_ranges(rows.withColumn(_BATCH, F.lit(-1).cast("long")))
        self._enter(0, -1)
        return True

    def append(self, rows: DataFrame, batch: int | None = None, flush_rows: int = 0) -> None:
        """Add the changes of a batch, numbered from 0 on; a batch that comes again replaces itself.

        Without `batch`, the column `_batch` numbers the rows, and several batches
        are written at once.  Further columns are stored but don't reach the table.
        `flush_rows` limits how many rows are written together, as one file.
        """
        if batch is None:
            rows = rows.hint("rebalance", _BATCH)
        else:
            rows = rows.withColumn(_BATCH, F.lit(batch).cast("long"))
            self._appended.add(batch)
        write_partitions(rows, f"{self.root}/changes", _BATCH, flush_rows)

    def read(self, up_to: int | None = None) -> DataFrame:
        """The table's rows, with all changes so far, or with those of batches up to `up_to`, which must not be merged yet."""
        rows, pending = self._read("rows").drop(_RANGE), self._pending(up_to)
        if pending is not None:
            rows = self._newest(rows.unionByName(pending))
        return rows.filter(F.col(_BATCH).isNotNull()).select(*self.schema.fieldNames())

    def merge(self) -> bool:
        """Bring pending changes into the ranges they belong to; False if there are none."""
        pending = self._pending()
        newest = None if pending is None else pending.agg(F.max(_BATCH)).first()[0]
        if newest is None:
            return False
        self._replace(self._newest(self._in_ranges_of(pending).unionByName(pending)), newest)
        return True

    def put_back(self, rows: DataFrame, keys: DataFrame) -> None:
        """Store `rows` in place of what the table has for `keys`, older versions too; keys without a row go.

        `keys` is one column.  Pending changes are merged first, and batches that
        were merged don't come back.
        """
        self.merge()
        merged, keys = self._progress()[1], keys.toDF(self.key).distinct()
        # a key that goes leaves a row without a batch, so that its range is written even if nothing else is in it
        back = keys.join(rows.select(*self.schema.fieldNames(), F.lit(merged).cast("long").alias(_BATCH)), self.key, "left")
        self._replace(self._in_ranges_of(keys).join(keys, self.key, "left_anti").unionByName(back), merged)

    def changes(self) -> DataFrame:
        """All changes that were appended, with their further columns and `_batch`."""
        return self.spark.read.parquet(f"{self.root}/changes")

    def _read(self, table: str, number: str = _RANGE) -> DataFrame:
        """The rows of one of the tables, with `_batch` and the number of their partition."""
        schema = T.StructType([*self._stored.fields, T.StructField(number, T.IntegerType())] if number != _BATCH else self._stored.fields)
        if not partitions(self.spark, f"{self.root}/{table}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")

    def _range(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.ranges)).cast("int").alias(_RANGE)

    def _in_ranges_of(self, keys: DataFrame) -> DataFrame:
        """The stored rows of all ranges that `keys` fall into."""
        touched = [r[0] for r in keys.select(self._range()).distinct().collect()]
        return self._read("rows").filter(F.col(_RANGE).isin(touched)).drop(_RANGE)

    def _progress(self) -> tuple[int, int]:
        """The last merge and the last batch it took in."""
        return tuple(self.spark.read.parquet(f"{self.root}/merges").agg(F.max(_MERGE), F.max(_UP_TO)).first())

    def _enter(self, merge: int, up_to: int) -> None:
        row = self.spark.createDataFrame([(merge, up_to)], f"{_MERGE} int, {_UP_TO} long")
        write_partitions(row.coalesce(1), f"{self.root}/merges", _MERGE)

    def _pending(self, up_to: int | None = None) -> DataFrame | None:
        """Changes and staged rows that no finished merge has taken in; None if there are none."""
        merge, merged = self._progress()
        found = []
        batches = [b for b in partitions(self.spark, f"{self.root}/changes") if b > merged]
        if batches and self.prepare:
            found.append(self._prepared([b for b in batches if up_to is None or b <= up_to]))
        elif batches:
            found.append(self._read("changes", _BATCH).filter(F.col(_BATCH) > merged))
        if any(m > merge for m in partitions(self.spark, f"{self.root}/staged")):
            found.append(self._read("staged", _MERGE).filter(F.col(_MERGE) > merge).drop(_MERGE))
        if not found:
            return None
        pending = found[0].unionByName(found[1]) if len(found) > 1 else found[0]
        return pending if up_to is None else pending.filter(F.col(_BATCH) <= up_to)

    def _prepared(self, batches: list[int]) -> DataFrame:
        """Rows made from the stored changes of `batches`, as changes of the last of them."""
        stored = T.StructType([*self.arriving.fields, T.StructField(_BATCH, T.LongType())])
        changes = self.spark.read.schema(stored).parquet(f"{self.root}/changes").filter(F.col(_BATCH).isin(batches)).drop(_BATCH)
        return self.prepare(changes).withColumn(_BATCH, F.lit(max(batches, default=None)).cast("long"))

    def _newest(self, rows: DataFrame) -> DataFrame:
        """One row for each key, the greatest by the table's order."""
        values = [c for c in self._stored.fieldNames() if c != self.key]
        best = rows.groupBy(self.key).agg(F.max_by(F.struct(*values), F.struct(*self.order, _BATCH)).alias("_best"))
        return best.select(self.key, *[F.col("_best")[c].alias(c) for c in values])

    def _replace(self, rows: DataFrame, up_to: int) -> None:
        """Write whole ranges by way of `staged`, and enter the merge once they are in place."""
        merge = self._progress()[0] + 1
        write_partitions(rows.withColumn(_MERGE, F.lit(merge)), f"{self.root}/staged", _MERGE)
        self._write_ranges(self._read("staged", _MERGE).filter(F.col(_MERGE) == merge))
        self._enter(merge, up_to)
        done = {b for b in self._appended if b <= up_to}
        self._appended -= done
        self._delete(f"staged/{_MERGE}={merge}", *[f"changes/{_BATCH}={b}" for b in done])

    def _write_ranges(self, rows: DataFrame) -> None:
        ranged = rows.select(*self._stored.fieldNames(), self._range())
        write_partitions(ranged.hint("rebalance", _RANGE), f"{self.root}/rows", _RANGE)

    def _delete(self, *names: str) -> None:
        """Delete partitions that this object wrote itself and that a merge has taken in."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
