"""Intermediate tables in the folder that all executors share.

``spark.checkpoint.dir`` names that folder. A written table survives lost
executors, cuts the lineage and can be read several times.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SETTING = "spark.checkpoint.dir"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder; a session on one machine gets a temporary one if none is set."""
    folder = spark.conf.get(SETTING, None)
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError(f"set {SETTING} to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="larder-")
    spark.conf.set(SETTING, folder)
    return folder


def written(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """``df`` written as a new Parquet table in the shared folder, and read from there."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", codec).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def remove(*tables: DataFrame) -> None:
    """Delete the files of tables that ``written`` returned. Nothing that is still to be computed may read them."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
