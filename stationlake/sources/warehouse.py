"""The warehouse: Parquet tables under one root folder.

Tables are written with Spark's file committers, so a failed job leaves no
partial files behind. Appends are made idempotent by the jobs themselves: each
one appends only keys the table does not hold yet, so rerunning a job after a
stop part-way through its writes adds exactly what is still missing.

Partitions are replaced by a swap: the new ones are written beside the table and
marked as ready, then each folder is moved into the place of the old one. Whoever
opens the table next finishes a swap that stopped half-way, so no row is ever
missing or there twice. Replaced folders are kept; their retention is left to
operations. Moving a folder has to be one step, as it is on HDFS.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Upper bound on rows per written file, so a hot partition never yields one huge file.
MAX_RECORDS_PER_FILE = 5_000_000
# Columns rows are clustered on inside each written file, when a table has them.
CLUSTER_COLUMNS = ("station_name", "date")
# New partitions on their way into a table, and those they replaced.
SWAPS = "_swaps"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """True once a write of the table has committed data or a success marker."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return False
        for status in fs.listStatus(path):
            child = status.getPath().getName()
            if child == "_SUCCESS" or not child.startswith(("_", ".")):
                return True
        return False

    def _files(self, path: str):
        """The file system that holds `path`, and `path` as it takes it."""
        jvm = self.spark.sparkContext._jvm
        where = jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def _children(self, path: str) -> list[str]:
        """Names in the folder `path` that aren't hidden; none if there is no such folder."""
        fs, where = self._files(path)
        names = [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []
        return sorted(n for n in names if not n.startswith(("_", ".")))

    def _move(self, source: str, target: str) -> None:
        fs, where = self._files(source)
        if not fs.rename(where, self._files(target)[1]):
            raise OSError(f"could not move {source} to {target}")

    def load_names(self, name: str) -> list[str]:
        """Names of the loads that have a folder `load=...` of their own in a table."""
        return [c.split("=", 1)[1] for c in self._children(self.path(name)) if c.startswith("load=")]

    def partition_files(self, name: str) -> dict[str, tuple[int, int]]:
        """Number and total bytes of the data files in every partition folder of a table with one partition column."""
        self.settle(name)
        found = {}
        for folder in self._children(self.path(name)):
            fs, where = self._files(f"{self.path(name)}/{folder}")
            sizes = [s.getLen() for s in fs.listStatus(where) if not s.getPath().getName().startswith(("_", "."))]
            found[folder] = (len(sizes), sum(sizes))
        return found

    def swap_folder(self, name: str) -> str:
        """A new folder for partitions that are to replace some of the table's: write them to `<folder>/new`."""
        return f"{self.root}/{SWAPS}/{name}/{uuid.uuid4().hex}"

    def swap(self, name: str, folder: str) -> None:
        """Put the partitions under `<folder>/new` in the place of the table's."""
        for part in ("old", "ready"):
            fs, where = self._files(f"{folder}/{part}")
            fs.mkdirs(where)
        self.settle(name)

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace the partitions present in `df`, which may read the table itself, by a swap."""
        folder = self.swap_folder(name)
        self.replace(df, f"{folder.removeprefix(self.root + '/')}/new", partition_by)
        self.swap(name, folder)

    def settle(self, name: str) -> None:
        """Finish swaps of the table that were ready but stopped half-way."""
        for run in self._children(f"{self.root}/{SWAPS}/{name}"):
            folder = f"{self.root}/{SWAPS}/{name}/{run}"
            if "ready" not in self._children(folder):
                continue
            for part in self._children(f"{folder}/new"):
                place = f"{self.path(name)}/{part}"
                fs, where = self._files(place)
                if fs.exists(where):
                    self._move(place, f"{folder}/old/{part}")
                self._move(f"{folder}/new/{part}", place)
            self._move(f"{folder}/ready", f"{folder}/done")

    def finished(self, name: str) -> bool:
        """True once a whole write of the table has been committed.

        A stopped write can leave some of its files in place, but no success marker.
        """
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/_SUCCESS")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The table, or an empty frame of `schema` when it was never written."""
        self.settle(name)
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        self._write(df, name, "append", partition_by)

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Replace the partitions present in `df` and keep the others (dynamic overwrite).

        Without partition columns this replaces the whole table.
        """
        self._write(df, name, "overwrite", partition_by, "dynamic")

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None, placed: bool = False) -> None:
        """Replace the whole table, all partitions included.

        `placed` tells that the rows of each partition lie together already and needn't be shuffled.
        """
        self._write(df, name, "overwrite", partition_by, "static", placed)

    def move_in(self, source: str, name: str) -> None:
        """Move the data files of the table `source` into `name`, which has the same partition column.

        After a stop part-way every row is in just one of the two tables.
        """
        self.settle(name)
        for part in self._children(self.path(source)):
            fs, where = self._files(f"{self.path(name)}/{part}")
            fs.mkdirs(where)
            for file in self._children(f"{self.path(source)}/{part}"):
                self._move(f"{self.path(source)}/{part}/{file}", f"{self.path(name)}/{part}/{file}")

    def _write(
        self, df: DataFrame, name: str, mode: str, partition_by: list[str] | None, overwrite_mode: str | None = None, placed: bool = False
    ) -> None:
        self.settle(name)
        if partition_by and not placed:
            # Rebalance on the partition columns: AQE splits hot partitions and
            # merges small ones, so each year gets a few right-sized files
            # instead of one file per task and year, or one huge task per year.
            df = df.hint("rebalance", *partition_by)
        cluster = [c for c in CLUSTER_COLUMNS if c in df.columns]
        if cluster:
            # Sorted files give Parquet row groups tight station and date
            # ranges, so station- or date-filtered reads skip most of them.
            df = df.sortWithinPartitions(*(partition_by or []), *cluster)
        writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        if overwrite_mode:
            writer = writer.option("partitionOverwriteMode", overwrite_mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
