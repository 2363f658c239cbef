"""Reading the pipeline's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of the recipe pipeline, by stage.
CONTROL_TABLES = ("search_responses", "pipeline_batches", "completed_axes", "sync_state")
BRONZE_TABLES = ("bronze_recipes",)
SILVER_TABLES = (
    "silver_recipes", "dim_cuisines", "dim_diets", "dim_ingredients",
    "recipe_cuisines", "recipe_diets", "recipe_ingredients",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).bronze_recipes``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    Used for dimension tables whose size is bounded by rule (cuisines,
    diets). A cheap ``limit(max_rows + 1).count()`` proves the bound; beyond it
    the table is left to the planner, which shuffles instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
