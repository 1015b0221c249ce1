"""Table reader: one Parquet file (or folder) per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`; Parquet keeps the scan columnar so
    Catalyst can prune columns and push filters into it."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: str, columns: list[str] | None = None) -> DataFrame:
    """Tolerant CSV scan with a declared schema: malformed values become null
    (PERMISSIVE), a missing path gives an empty table, optional column list."""
    reader = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
    try:
        df = reader.csv(path)
    except Exception as err:  # only a missing path becomes an empty table
        if "PATH_NOT_FOUND" not in str(err):
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*columns) if columns else df
