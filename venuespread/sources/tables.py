"""Captured tables, read from a folder of Parquet tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One captured table by name, with its fixed schema (``schemas.TABLES``)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))
