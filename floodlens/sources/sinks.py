"""Table sinks: partitioned overwrite, append, and in-place replacement
through a staging location."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ASIDE = ".replaced-"


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in `df` (dynamic partition
    overwrite), so a rerun with the same input leaves the same table."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Create or append, columns aligned by name by the Parquet schema."""
    df.write.mode("append").format(fmt).save(path)


def file_system(spark: SparkSession, path: str):
    """The store that holds `path`, and the path as the store names it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if there is none. If a replacement
    stopped half-way, the version it had set aside is put back first. Any other
    read error is raised."""
    fs, target = file_system(spark, path)
    if not fs.exists(target):
        aside = fs.globStatus(file_system(spark, f"{path.rstrip('/')}{ASIDE}*")[1]) or []
        if not len(aside):
            return None
        latest = max(aside, key=lambda s: s.getPath().getName())
        rename(spark, latest.getPath().toString(), path)
    return spark.read.parquet(path)


def rename(spark: SparkSession, old: str, new: str) -> None:
    fs, source = file_system(spark, old)
    if not fs.rename(source, file_system(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def replace_table(df: DataFrame, path: str, staging_root: str, partition_cols: list[str] | None = None) -> None:
    """Replace the Parquet table at `path` with `df`, even when `df` reads `path`.

    The new version is written whole under `staging_root` (in the same store),
    then the old one is set aside beside `path` and the new one takes its name.
    No step deletes stored rows: after a stop in between, `stored_table` restores
    the version set aside. Versions set aside stay until their owner removes them.
    """
    spark = df.sparkSession
    fs, target = file_system(spark, path)
    staged = f"{staging_root.rstrip('/')}/stage-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_cols or []).parquet(staged)
    if fs.exists(target):
        rename(spark, path, f"{path.rstrip('/')}{ASIDE}{time.time_ns()}")
    fs.mkdirs(target.getParent())
    rename(spark, staged, path)
