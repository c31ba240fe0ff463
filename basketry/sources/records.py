"""JSON-lines records (business listings and review exports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_records(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read JSON lines, one object per line.

    Without a ``schema`` Spark infers one (an extra pass over the input); pass
    the schema for large exports so only the needed columns are parsed.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
