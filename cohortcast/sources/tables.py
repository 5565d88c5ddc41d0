"""Readers for the input tables. Each is a ``<name>.parquet`` file or folder, read with its declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortcast.schemas import TABLE_SCHEMAS
from cohortcast.sources import files


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_files(
    spark: SparkSession, tables_dir: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Read only the given files of a table, preserving its partition columns."""
    base_path = table_path(tables_dir, name)
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    return (
        reader.option("basePath", base_path)
        if files.is_folder(spark, base_path)
        else reader
    ).parquet(*paths)
