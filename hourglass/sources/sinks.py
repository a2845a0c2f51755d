"""Sinks: views, atomically published tables and partition-replaceable tables.

Published data is never overwritten in place. Every load writes new files under a fresh,
uniquely named load directory, and only then commits one row per replaced partition to the
table's *manifest*, a folder of small Parquet commits next to the data, each in its own folder. Readers resolve the manifest to the
latest load of every partition, so:

* a reader sees either the previous or the new state, never a missing or half-written one (a
  commit is a single file, visible only once its write job has committed);
* a failed computation or write leaves the published state unchanged (nothing was appended);
* rerunning a load gives the same table (the newer load of the partition simply wins);
* no file is ever deleted, so a previous version stays readable for readers still using it.
  Old loads are left for the operator's retention policy.

The writer assumes one loader per table at a time, as a scheduled pipeline has.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_TABLE = "*"

# What Spark names the partition of rows whose partition value is NULL or empty.
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"

# Every this many commits the manifest's current state is written as one snapshot file.
MANIFEST_SNAPSHOT_EVERY = 32

_MANIFEST_ENTRY = re.compile(r"/(commit|snapshot)-(\d{12})-[0-9a-f]{12}/")

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("part_value", T.StringType(), False),
        T.StructField("load_path", T.StringType(), True),
        T.StructField("seq", T.LongType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
    ]
)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and streaming checkpoints.

    Taken from the session's ``spark.checkpoint.dir``. Only a local-mode session without one
    (tests, a laptop) gets a fresh temporary folder as its checkpoint folder, which later calls
    then return; a cluster session without one is an error, since executors cannot share a
    local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hourglass-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame, label: str = "materialized") -> DataFrame:
    """Compute `df` once into a Parquet table in the shared work folder and read it back.

    For a relation that several later queries read: they scan the written copy instead of
    recomputing it, and a lost executor re-reads the copy instead of replaying the whole plan.
    Unlike an RDD checkpoint, the write runs the plan once and stores it columnar.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the work folder for one run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def _write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet folder. Callers rebalance a partitioned write on its partition columns
    first, so adaptive execution sizes the write tasks (splitting a large partition) instead of
    every task writing a small file into every partition."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _written_parts(spark: SparkSession, load_path: str, schema: T.StructType) -> dict[str, str]:
    """Partition value -> folder name of a load, from its file listing; no data is read.

    Spark escapes characters such as a colon in the folder name, and the listing escapes that
    name once more as part of a URI.
    """
    folders = {}
    for path in spark.read.schema(schema).parquet(load_path).inputFiles():
        for segment in path.split("/"):
            if segment.startswith("_part="):
                folder = unquote(segment)
                folders[unquote(folder[len("_part="):])] = folder
    return folders


@dataclass(frozen=True)
class VersionedTable:
    """A table at `root` whose partitions (or whole content) are replaced by versioned loads.

    With ``part_column=None`` the table has a single partition and every load replaces all of
    it. Otherwise each load replaces the partitions named in it and keeps all others.
    """

    root: str
    part_column: str | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest_files(self, spark: SparkSession) -> list[tuple[str, int, str]]:
        """(kind, seq, path) of every committed manifest file; a listing, no data read."""
        try:
            listing = spark.read.schema(_MANIFEST_SCHEMA).option("recursiveFileLookup", "true")
            files = listing.parquet(self.manifest_path).inputFiles()
        except Exception as exc:  # no load has been committed yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        found = []
        for path in files:
            match = _MANIFEST_ENTRY.search(path)
            if match:
                found.append((match.group(1), int(match.group(2)), path))
        return found

    def _manifest(self, spark: SparkSession) -> DataFrame | None:
        """Manifest rows that decide the current state: the newest snapshot and later commits."""
        files = self._manifest_files(spark)
        if not files:
            return None
        snapshots = [seq for kind, seq, _ in files if kind == "snapshot"]
        since = max(snapshots) if snapshots else 0
        wanted = [
            path
            for kind, seq, path in files
            if (kind == "snapshot" and seq == since) or (kind == "commit" and seq > since)
        ]
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(*wanted)

    def current_loads(self, spark: SparkSession) -> dict[str, str | None]:
        """Latest load path per partition value (None for a partition replaced by no rows).

        The manifest holds one row per load and partition, so this collects at most the number
        of partitions, never table data.
        """
        return {value: path for value, (path, _) in self._current(spark).items()}

    def _current(self, spark: SparkSession) -> dict[str, tuple[str | None, int]]:
        manifest = self._manifest(spark)
        if manifest is None:
            return {}
        latest = manifest.groupBy("part_value").agg(
            F.max_by("load_path", "seq").alias("load_path"), F.max("seq").alias("seq")
        )
        return {row.part_value: (row.load_path, row.seq) for row in latest.collect()}

    def next_seq(self, spark: SparkSession) -> int:
        """One past the newest commit's sequence number, read from file names."""
        files = self._manifest_files(spark)
        return max((seq for _, seq, _ in files), default=0) + 1

    def snapshot_manifest(self, spark: SparkSession) -> None:
        """Write the current state as one manifest snapshot; readers then skip older commits.

        The snapshot covers only the unbroken run of commits after the previous snapshot, so a
        commit still being written (a gap in the sequence) stays above it and is read once it
        lands. Older commit files stay, unread.
        """
        files = self._manifest_files(spark)
        previous = max((s for kind, s, _ in files if kind == "snapshot"), default=0)
        landed = {s for kind, s, _ in files if kind == "commit"}
        seq = previous
        while seq + 1 in landed:
            seq += 1
        if seq == previous:
            return
        now = dt.datetime.now().replace(microsecond=0)
        rows = [(value, path, row_seq, now) for value, (path, row_seq) in self._current(spark).items()]
        target = f"{self.manifest_path}/snapshot-{seq:012d}-{uuid.uuid4().hex[:12]}"
        spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(target)

    def write_load(self, df: DataFrame, parts: Iterable[object] | None = None) -> list[tuple[str, str | None]]:
        """Write `df` as a new, not yet visible load; return the manifest entries that publish it.

        `parts` lists the partition values the load replaces; a value without rows in `df`
        becomes empty once committed. Without `parts`, the partitions present in `df` are
        replaced (for a whole table: everything). Rows of `df` outside `parts` are an error.
        """
        load_path = f"{self.root}/load-{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        if self.part_column is None:
            _write_parquet(df, load_path)
            return [(WHOLE_TABLE, load_path)]
        key = F.col(self.part_column).cast("string")
        staged = df.withColumn("_part", key)
        _write_parquet(staged.hint("rebalance", "_part"), load_path, ["_part"])
        present = _written_parts(df.sparkSession, load_path, staged.schema)
        if _NULL_PART in present:
            raise ValueError(f"{self.part_column} must not be NULL or empty in a partitioned load")
        wanted = set(present) if parts is None else {str(p) for p in parts}
        unexpected = set(present) - wanted
        if unexpected:
            raise ValueError(f"load holds rows outside the partitions it replaces: {sorted(unexpected)[:5]}")
        return [(v, f"{load_path}/{present[v]}" if v in present else None) for v in sorted(wanted)]

    def replace(self, df: DataFrame, parts: Iterable[object] | None = None) -> None:
        """Write `df` as a new load and make it current for its partitions in one commit."""
        self.commit(df.sparkSession, self.write_load(df, parts))

    def commit(self, spark: SparkSession, entries: list[tuple[str, str | None]], seq: int | None = None) -> None:
        """Make loads current for their partitions with one manifest commit.

        `seq` orders commits; by default it follows the latest one in the manifest. Each commit
        is written to its own folder, so commits with distinct sequence numbers never interfere
        and may run concurrently.
        """
        if not entries:
            return
        seq = seq if seq is not None else self.next_seq(spark)
        now = dt.datetime.now().replace(microsecond=0)
        rows = [(value, path, seq, now) for value, path in entries]
        commit_path = f"{self.manifest_path}/commit-{seq:012d}-{uuid.uuid4().hex[:12]}"
        spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(commit_path)
        if seq % MANIFEST_SNAPSHOT_EVERY == 0:
            self.snapshot_manifest(spark)

    def read(
        self, spark: SparkSession, schema: T.StructType | None = None, parts: Iterable[object] | None = None
    ) -> DataFrame:
        """The table's current content, or only that of the partitions in `parts`."""
        loads = self.current_loads(spark)
        if parts is not None:
            wanted = {str(p) for p in parts}
            loads = {k: v for k, v in loads.items() if k in wanted}
        paths = sorted(p for p in loads.values() if p)
        if not paths:
            if schema is None:
                raise ValueError(f"table at {self.root} has no rows and no schema was given")
            return spark.createDataFrame([], schema)
        df = spark.read.parquet(*paths)
        if "_part" in df.columns:
            df = df.drop("_part")
        if schema is not None:
            df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        return df

    def exists(self, spark: SparkSession) -> bool:
        return bool(self.current_loads(spark))


def publish_table(
    df: DataFrame, root: str, view_name: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace a whole table atomically and return its new content, read back.

    The new version is written under its own name, then the manifest switches readers to it in
    one step; the previous version's files stay. With `view_name`, the session's view of that
    name is repointed to the new version as well.
    """
    spark = df.sparkSession
    table = VersionedTable(root)
    if partition_by:
        load_path = f"{root}/load-{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        _write_parquet(df.hint("rebalance", *partition_by), load_path, partition_by)
        table.commit(spark, [(WHOLE_TABLE, load_path)])
    else:
        table.replace(df)
    published = table.read(spark).select([F.col(f.name).cast(f.dataType) for f in df.schema.fields])
    if view_name:
        publish_view(published, view_name)
    return published


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Current version of a table published with `publish_table`."""
    return VersionedTable(root).read(spark)


__all__ = [
    "VersionedTable",
    "fresh_dir",
    "materialize",
    "publish_table",
    "publish_view",
    "read_table",
    "work_dir",
]
