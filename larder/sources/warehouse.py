"""Tables that jobs publish together.

Parquet files can't be overwritten while they are read, and Spark replaces the
partitions of one table at a time. So a job writes new folders and then
publishes: one small file names the folders that each changed table now consists
of. Readers see all tables as they were before or after, never a mix. Tables
that were never published are read from a seed folder of ``<name>.parquet``
files. Nothing is deleted, and one writer at a time is assumed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import table_path

PUBLISHED = "version long, table string, paths array<string>, published_at timestamp"
PART = "part"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a session on one machine names none, a new folder is made and set as
    the checkpoint folder; on a cluster that is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="larder-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def part_of(key: str, parts: int) -> Column:
    """The part of a table that holds a key, by hash: ``3-of-16``."""
    return F.concat(F.pmod(F.xxhash64(key), F.lit(parts)).cast("string"), F.lit(f"-of-{parts}"))


class Warehouse:
    """Tables under ``root``; ``seed`` is a folder to read unpublished ones from.

    ``parts`` is how many folders a table gets when it is first merged; choose it
    so that one part holds a few hundred MB. A table keeps its number.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None, parts: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.parts = parts
        self._staged: dict[str, list[str]] = {}
        self._current: dict[str, tuple[int, list[str]]] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, seed: str | None = None, name: str = "warehouse", parts: int = 16) -> Warehouse:
        """A new, empty warehouse inside the shared checkpoint folder."""
        return cls(spark, f"{shared_dir(spark).rstrip('/')}/{name}-{new_run_id()}", seed, parts)

    # -- reading -------------------------------------------------------------
    def _tables(self) -> dict[str, tuple[int, list[str]]]:
        """Per published table, its latest version and folders; read once, then kept up by this instance's publishes."""
        if self._current is None:
            self._current = {}
            rows = self._if_found(lambda: self.spark.read.schema(PUBLISHED).json(f"{self.root}/_published"))
            if rows is not None:
                latest = rows.groupBy("table").agg(F.max(F.struct("version", "paths")).alias("of"))
                self._current = {r["table"]: (r["of"]["version"], r["of"]["paths"]) for r in latest.collect()}
        return self._current

    @staticmethod
    def _if_found(read: Callable[[], DataFrame]) -> DataFrame | None:
        try:
            return read()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _paths(self, name: str) -> list[str]:
        """The folders of a table: published ones, else the seed file if there is one."""
        if name in self._tables():
            return self._tables()[name][1]
        path = table_path(self.seed, name) if self.seed else None
        return [path] if path and self._if_found(lambda: self.spark.read.parquet(path)) is not None else []

    def published(self, name: str) -> bool:
        return name in self._tables()

    def read_optional(self, name: str) -> DataFrame | None:
        paths = self._paths(name)
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, name: str) -> DataFrame:
        df = self.read_optional(name)
        if df is None:
            raise KeyError(f"table {name} is neither published in {self.root} nor seeded")
        return df

    # -- writing -------------------------------------------------------------
    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        path = f"{self.root}/{name}/{new_run_id()}"
        df.write.partitionBy(*partition_by).parquet(path)
        return path

    def scratch(self, name: str, df: DataFrame) -> DataFrame:
        """An intermediate result, written and read back, which cuts the lineage of long jobs."""
        return self.spark.read.parquet(self._write(f"_work/{name}", df))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` as the whole new table, visible with the next publish; returns it read back."""
        path = self._write(name, df)
        self._staged[name] = [path]
        return self.spark.read.parquet(path)

    def stage_append(self, name: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` as more rows of a table, visible with the next publish; returns them read back."""
        path = self._write(name, df)
        self._staged[name] = [*self._staged.get(name, self._paths(name)), path]
        return self.spark.read.parquet(path)

    def stage_merge(self, name: str, key: str, touched: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrites the parts of a table that can hold the ``touched`` keys; the others stay as they are.

        ``merged`` turns the current rows of these parts into their new rows. The
        first merge of a table deals all of its rows into parts.
        """
        paths = self._paths(name)
        dealt = [p for p in paths if f"/{PART}=" in p]
        parts = int(dealt[0].rsplit("-", 1)[1]) if dealt else self.parts
        if dealt:
            hit = {f"{PART}={r[0]}" for r in touched.select(part_of(key, parts)).distinct().collect()}
            if not hit:
                return
            kept = [p for p in dealt if p.rsplit("/", 1)[1] not in hit]
            # The first folder has no rows; it tells the columns when no part is left.
            empty = [p for p in paths if p not in dealt]
            old = self.spark.read.parquet(*empty, *[p for p in dealt if p not in kept])
        else:
            kept, old = [], self.read(name)
            empty = [self._write(name, old.limit(0).coalesce(1))]
        new = merged(old)
        path = self._write(name, new.withColumn(PART, part_of(key, parts)).repartition(PART), PART)
        files = self.spark.read.schema(new.schema).parquet(path).inputFiles()
        self._staged[name] = [*empty, *kept, *sorted({f"{path}/{f.rsplit('/', 2)[1]}" for f in files})]

    def discard(self) -> None:
        """Forgets what was staged since the last publish."""
        self._staged = {}

    def publish(self) -> None:
        """Makes everything staged visible at once."""
        if not self._staged:
            return
        version = max((v for v, _ in self._tables().values()), default=0) + 1
        rows = [(version, name, paths, datetime.now(timezone.utc)) for name, paths in sorted(self._staged.items())]
        self.spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").json(f"{self.root}/_published")
        self._tables().update({name: (version, paths) for name, paths in self._staged.items()})
        self._staged = {}
