"""Typed reads of the tables in a table folder (``<root>/<name>.parquet``)."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; filters and column pruning
    still reach the Parquet scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
