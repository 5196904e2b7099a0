"""Committed folders on a shared file system: how jobs publish results atomically.

Plain Parquet has no transactions, and a job must never overwrite the folder it reads. So
every write goes to a new, uniquely named data folder, and a small commit marker written
last (create-if-absent, so the first writer of a version wins) makes it visible. Readers
only follow markers, so they never see half-written output, and a replayed write of an
already committed version is detected and skipped. Folders of attempts that crashed before
their marker stay invisible; nothing here deletes anything.

Two layouts share the markers:

- VersionedTable: each version is a complete snapshot (balances, models, audits).
- BatchLog: each committed batch appends one folder to each of several tables at once
  (a run of the ingest lands in every table or in none).
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MARKERS = "_commits"


class _Fs:
    """The few Hadoop FileSystem calls needed for markers, on any cluster file system."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = root.rstrip("/")
        self._fs = self._path(self.root).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def list_names(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p))

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def create_exclusive(self, path: str, text: str) -> bool:
        """Publish a small, complete file unless it exists; True when this call created it."""
        final, scratch = self._path(path), self._path(f"{path}.{uuid.uuid4().hex}.tmp")
        if self._fs.exists(final):
            return False
        out = self._fs.create(scratch, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        # A crash before the rename leaves nothing that readers see.
        return not self._fs.exists(final) and self._fs.rename(scratch, final)

    def publish(self, path: str, text: str) -> None:
        """create_exclusive() that fails when another run got there first."""
        if not self.create_exclusive(path, text):
            raise RuntimeError(f"another run has committed {path}; nothing was published")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()


def _marker_name(version: int) -> str:
    return f"{version:020d}.json"


class VersionedTable:
    """A table published as numbered, complete snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fs = _Fs(spark, root)
        self.root = self.fs.root

    def versions(self) -> list[int]:
        names = self.fs.list_names(f"{self.root}/{MARKERS}")
        return [int(n.split(".")[0]) for n in names if n.endswith(".json")]

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return max(vs) if vs else None

    def is_committed(self, version: int) -> bool:
        return self.fs.exists(f"{self.root}/{MARKERS}/{_marker_name(version)}")

    def path_of(self, version: int) -> str:
        info = json.loads(self.fs.read_text(f"{self.root}/{MARKERS}/{_marker_name(version)}"))
        return f"{self.root}/{info['path']}"

    def read(self, version: int | None = None, before: int | None = None) -> DataFrame | None:
        """The snapshot at `version` (default: latest committed, or latest below `before`)."""
        v = version if version is not None else self.latest(before)
        if v is None:
            return None
        return self.spark.read.parquet(self.path_of(v))

    def read_over(self, stored: DataFrame, key: str) -> DataFrame:
        """The latest snapshot, and the rows of `stored` whose key it lacks."""
        latest = self.read()
        if latest is None:
            return stored
        return latest.unionByName(stored.join(latest, key, "left_anti"))

    def commit(self, df: DataFrame, version: int | None = None,
               partition_by: list[str] | None = None) -> int:
        """Write `df` as `version` (default: next number); a committed version is kept."""
        if version is None:
            latest = self.latest()
            version = 0 if latest is None else latest + 1
        if self.is_committed(version):
            return version
        rel = f"data/{version:020d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{rel}")
        self.fs.publish(f"{self.root}/{MARKERS}/{_marker_name(version)}",
                        json.dumps({"version": version, "path": rel}))
        return version


class BatchLog:
    """Several append-only tables that gain one folder each per committed batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fs = _Fs(spark, root)
        self.root = self.fs.root

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/{MARKERS}/{_marker_name(batch_id)}"

    def batches(self) -> list[int]:
        names = self.fs.list_names(f"{self.root}/{MARKERS}")
        return [int(n.split(".")[0]) for n in names if n.endswith(".json")]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def is_committed(self, batch_id: int) -> bool:
        return self.fs.exists(self._marker(batch_id))

    def read(self, table: str, schema, since: int = 0) -> DataFrame:
        """(batch, columns of `schema`): the committed rows of `table`, from batch `since` on."""
        paths = []
        for batch_id in self.batches():
            if batch_id >= since:
                folder = json.loads(self.fs.read_text(self._marker(batch_id)))["tables"].get(table)
                paths += [f"{self.root}/{folder}"] if folder else []
        if not paths:
            return self.spark.createDataFrame([], schema).select(F.lit(0).cast("long").alias("batch"), "*")
        # The number of a batch is in the name of its folder.
        named = StructType([*schema.fields, StructField("batch", StringType())])
        rows = self.spark.read.schema(named).option("basePath", f"{self.root}/{table}").parquet(*paths)
        return rows.select(F.substring("batch", 1, 20).cast("long").alias("batch"), *schema.fieldNames())

    def latest(self, table: str) -> int | None:
        """The newest batch that wrote to `table`."""
        for batch_id in reversed(self.batches()):
            if table in json.loads(self.fs.read_text(self._marker(batch_id)))["tables"]:
                return batch_id
        return None

    def commit(self, batch_id: int, tables: dict[str, DataFrame], partition_by: tuple[str, ...] = ()) -> bool:
        """Land one batch in every table, then publish it; False if it was already there.

        The tables are written side by side, as small batches leave most executors idle.
        """
        if self.is_committed(batch_id):
            return False
        written = {name: f"{name}/batch={batch_id:020d}-{uuid.uuid4().hex[:12]}" for name in tables}
        with ThreadPoolExecutor(len(tables)) as pool:
            writes = [pool.submit(df.write.mode("errorifexists").partitionBy(*partition_by).parquet, f"{self.root}/{written[name]}")
                      for name, df in tables.items()]
            for write in writes:
                write.result()
        return self.fs.create_exclusive(self._marker(batch_id), json.dumps({"batch_id": batch_id, "tables": written}))
