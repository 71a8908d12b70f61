"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of ``base_dir`` (``<base_dir>/<name>.parquet``).

    The schema is declared, so the reader never infers types and prunes
    columns and pushes filters into the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
