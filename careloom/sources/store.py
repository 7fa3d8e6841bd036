"""A snapshot store of Parquet tables with all-or-nothing publishing.

Each write lands in a new snapshot folder ``<root>/snapshots/<id>/<table>``. Nothing
reads a snapshot until a commit record naming it is appended to ``<root>/_commits``;
readers take the newest committed snapshot holding the table. A failed or unvalidated
write therefore never becomes visible, and the previous snapshot stays readable.

Keyed tables are divided into buckets by key. A snapshot of such a table writes only the
buckets whose keys change; its commit record says which snapshot holds each of the others.

The root should be on storage every executor can reach (the cluster's shared folder).
Single writer per root is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# `holders` names, for each bucket of a keyed table, the snapshot with its rows; NULL if it has none.
_COMMIT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("holders", T.ArrayType(T.StringType()), True),
])

BUCKET = "_bucket"
SLICE = "_slice"
# A bucket is written by several tasks, and a new table gets buckets of about this many rows.
SLICES = 8
ROWS_PER_BUCKET = 1_000_000
COMPRESSION = "zstd"
# `mark_keys` hands every task a table of this many rows at most, of 64 bits each.
CELLS = 1 << 20


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at `path`; an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a key: a hash, so that it never depends on the other keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def deal(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """`rows` shuffled by BUCKET and SLICE, which are added: several tasks share a bucket."""
    return rows.withColumns({BUCKET: key_bucket(keys, buckets), SLICE: F.pmod(F.hash(*keys), F.lit(SLICES))}).repartition(BUCKET, SLICE)


def mark_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """`rows` with the column `name`: false only if their key is certainly not among `wanted`.

    Every key has a bit in a table of fixed size, which tasks get whole. So most rows can be
    kept out of a join with `wanted` that would shuffle them all.
    """
    place = F.xxhash64(F.lit(1), *keys)
    spot = {"_cell": F.shiftright(place, 6).bitwiseAND(F.lit(CELLS - 1)),
            "_bit": F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))}
    bits = wanted.withColumns(spot).groupBy("_cell").agg(F.bit_or("_bit").alias("_bits"))
    return rows.withColumns(spot).join(F.broadcast(bits), "_cell", "left").select(
        *rows.columns, F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False)).alias(name))


class SnapshotStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_bucket = rows_per_bucket
        self._written: list[str] = []
        self._held: set[str] = set()

    # -- writing ------------------------------------------------------------------------
    def new_snapshot_id(self) -> str:
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self._written.append(f"{now}-{uuid.uuid4().hex[:8]}")
        return self._written[-1]

    def table_path(self, snapshot_id: str, table: str) -> str:
        return f"{self.root}/snapshots/{snapshot_id}/{table}"

    def write(self, snapshot_id: str, table: str, frame: DataFrame) -> str:
        """Write one table into an uncommitted snapshot; returns its path."""
        path = self.table_path(snapshot_id, table)
        frame.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        return path

    def buckets_for(self, rows: int) -> int:
        """Into how many buckets a new table of so many rows is divided."""
        return 1 << max(0, -(-rows // self.rows_per_bucket) - 1).bit_length()

    def bucket_count(self, table: str, snapshot_id: str | None = None) -> int:
        """The number of buckets of a keyed table; 0 if it is not keyed or does not exist."""
        record = self._record(table, snapshot_id)
        return len(record.holders or []) if record else 0

    def write_buckets(self, snapshot_id: str, table: str, rows: DataFrame, buckets: int,
                      kept: Mapping[int, str | None] | None = None) -> list[str | None]:
        """Write a keyed table from rows with their BUCKET; returns the holders to commit.

        `kept` names the holders of buckets that stay as they are. A task should hold few
        buckets, as after :func:`deal` or in rows read from a table with the same keys and buckets.
        """
        path = self.table_path(snapshot_id, table)
        rows.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(BUCKET).parquet(path)
        filled = {int(name.split("=")[1]) for name in self._children(path) if name.startswith(f"{BUCKET}=")}
        holders = [(kept or {}).get(b, snapshot_id if b in filled else None) for b in range(buckets)]
        if not any(holders):
            # An empty file keeps the columns of a table without rows.
            rows.drop(BUCKET).limit(0).write.parquet(f"{path}/{BUCKET}=0")
            holders[0] = snapshot_id
        return holders

    def write_changes(self, snapshot_id: str, table: str, keys: Sequence[str], changes: DataFrame,
                      first: Sequence[str] = (), gone: str | None = None) -> list[str | None]:
        """Write the buckets of `table` that `changes` touches; returns the holders to commit.

        `changes` holds at most one row per key, which replaces the table's row; the columns
        `first` keep their earlier value. Rows where the column `gone` is true remove theirs.
        `changes` is read several times. If every bucket is touched anyway and the table's size no
        longer suits their number, it is chosen anew; otherwise rows that do not change are copied
        into their buckets without a shuffle.
        """
        if gone is None:
            changes, gone = changes.withColumn("_gone", F.lit(False)), "_gone"
        columns = [c for c in changes.columns if c != gone]
        record = self._record(table)
        holders = list(record.holders or []) if record else []
        touched = {b for b, in changes.select(key_bucket(keys, len(holders))).distinct().collect()} if holders else set()
        buckets = len(holders)
        if holders and len(touched) < buckets:
            prior = self._read_buckets(holders, touched, table).select(columns)
        else:
            prior = self._at(record, table).select(columns) if record else changes.select(columns).limit(0)
            fitting = self.buckets_for(prior.count() + changes.count())
            if not buckets <= 2 * fitting <= 4 * buckets:
                buckets = fitting
        copied = None
        if buckets == len(holders):
            marked = mark_keys(prior, changes, keys, "_may_change")
            copied = marked.where("NOT _may_change").select(key_bucket(keys, buckets).alias(BUCKET), *columns)
            prior = marked.where("_may_change").select(columns)
        versions = prior.withColumns({gone: F.lit(False), "_new": F.lit(0)}).unionByName(changes.withColumn("_new", F.lit(1)))
        # One shuffle serves both the merge and the layout.
        others = [c for c in columns if c not in (*keys, *first)]
        merged = deal(versions, keys, buckets).groupBy(BUCKET, SLICE, *keys).agg(
            F.max_by(F.struct(gone, *others), "_new").alias("_row"), *[F.min_by(c, "_new").alias(c) for c in first])
        rows = merged.where(~F.col(f"_row.{gone}")).select(
            BUCKET, *[F.col(f"_row.{c}").alias(c) if c in others else F.col(c) for c in columns])
        if copied is None:
            return self.write_buckets(snapshot_id, table, rows, buckets)
        untouched = {b: holder for b, holder in enumerate(holders) if b not in touched}
        return self.write_buckets(snapshot_id, table, copied.unionByName(rows), buckets, untouched)

    def commit(self, snapshot_id: str, tables: Iterable[str],
               holders: Mapping[str, list[str | None]] | None = None) -> None:
        """Make the snapshot's tables visible, all at once, with one small append."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(snapshot_id, t, now, (holders or {}).get(t)) for t in tables]
        (self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))

    def publish(self, tables: Mapping[str, DataFrame]) -> str:
        """Write every table into a new snapshot, then commit them together."""
        snapshot_id = self.new_snapshot_id()
        for name, frame in tables.items():
            self.write(snapshot_id, name, frame)
        self.commit(snapshot_id, list(tables))
        return snapshot_id

    # -- reading ------------------------------------------------------------------------
    def _commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/_commits", _COMMIT_SCHEMA)

    def _record(self, table: str, snapshot_id: str | None = None) -> Row | None:
        commits = self._commits().filter(F.col("table_name") == table)
        if snapshot_id:
            commits = commits.filter(F.col("snapshot_id") == snapshot_id)
        return commits.orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc()).first()

    def latest_snapshot(self, table: str) -> str | None:
        record = self._record(table)
        return record.snapshot_id if record else None

    def exists(self, table: str) -> bool:
        return self.latest_snapshot(table) is not None

    def is_empty(self, table: str) -> bool:
        """Whether the table has no rows, or does not exist."""
        record = self._record(table)
        return record is None or self._at(record, table).isEmpty()

    def _read_buckets(self, holders: Sequence[str | None], wanted: Iterable[int], table: str) -> DataFrame:
        paths = [f"{self.table_path(holders[b], table)}/{BUCKET}={b}" for b in wanted if holders[b]]
        if paths:
            return self.spark.read.parquet(*paths)
        return self._read_buckets(holders, range(len(holders)), table).limit(0)

    def _at(self, record: Row, table: str) -> DataFrame:
        if record.holders:
            return self._read_buckets(record.holders, range(len(record.holders)), table)
        return self.spark.read.parquet(self.table_path(record.snapshot_id, table))

    def differing(self, table: str, earlier: str, later: str) -> tuple[DataFrame, DataFrame]:
        """The rows of a keyed table in two snapshots, without the buckets that both share."""
        one, two = self._record(table, earlier), self._record(table, later)
        if not one.holders or not two.holders or len(one.holders) != len(two.holders):
            return self._at(one, table), self._at(two, table)
        changed = [b for b, (a, c) in enumerate(zip(one.holders, two.holders)) if a != c]
        return self._read_buckets(one.holders, changed, table), self._read_buckets(two.holders, changed, table)

    def read(self, table: str, snapshot_id: str | None = None) -> DataFrame:
        """The table as of its newest commit, or of `snapshot_id`, committed or not.

        Its snapshots are kept until :meth:`release`.
        """
        record = self._record(table, snapshot_id)
        if record is None and snapshot_id is None:
            raise LookupError(f"no committed snapshot of {table} under {self.root}")
        if record is None:
            return self.spark.read.parquet(self.table_path(snapshot_id, table))
        self._held |= {record.snapshot_id, *filter(None, record.holders or [])}
        return self._at(record, table)

    def read_pending(self, table: str, holders: Sequence[str | None] | None) -> DataFrame:
        """A keyed table with changes that are written but not committed; as it is without any."""
        return self._read_buckets(holders, range(len(holders)), table) if holders else self.read(table)

    def release(self) -> None:
        """Say that tables read so far, and all that derives from them, are no longer used."""
        self._held.clear()

    def ensure_table(self, table: str, schema: T.StructType) -> None:
        """Create the table as an empty committed snapshot if it has none yet."""
        if not self.exists(table):
            self.publish({table: self.spark.createDataFrame([], schema)})

    # -- cleaning up --------------------------------------------------------------------
    def _children(self, path: str) -> list[str]:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []

    def unneeded_snapshots(self, keep: Collection[str] = ()) -> list[str]:
        """Snapshots on storage that neither a newest commit nor a table still read relies on.

        These are replaced ones and those of writes that failed. `keep` adds snapshots that
        other sessions still read; a snapshot being written elsewhere belongs there too.
        """
        newest = self._commits().groupBy("table_name").agg(
            F.max_by(F.struct("snapshot_id", "holders"), F.struct("committed_at", "snapshot_id")).alias("c")).select("c.*").collect()
        needed = {s for row in newest for s in [row.snapshot_id, *(row.holders or [])]} | self._held | set(keep)
        return sorted(set(self._children(f"{self.root}/snapshots")) - needed)

    def remove_unneeded(self, keep: Collection[str] = ()) -> list[str]:
        """Remove those of the unneeded snapshots that this object wrote; returns their ids.

        Snapshots of earlier runs are left to whoever owns the folder:
        :meth:`unneeded_snapshots` lists them.
        """
        mine = [s for s in self.unneeded_snapshots(keep) if s in self._written]
        for snapshot_id in mine:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/snapshots/{snapshot_id}")
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return mine
