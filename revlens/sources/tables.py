"""Reading the Parquet tables a job works on.

Every job takes the folder that holds its tables; each table is one Parquet
dataset named ``<table>.parquet`` inside it.  Reads are lazy, so Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
