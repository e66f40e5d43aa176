"""Reading the input tables of a tables folder.

Each input table is a Parquet dataset named ``<table>.parquet`` inside one
folder. Column selection and filters on the returned DataFrames are pushed
into the Parquet scan by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsift import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema when one exists."""
    schema = schemas.INPUT_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
