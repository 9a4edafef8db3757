"""Reading the named Parquet tables of a lake folder (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def table_scan(spark: SparkSession, table: str, predicate: Column | str | None = None, fmt: str = "parquet") -> DataFrame:
    """A catalog table by name, or a stored table by path, optionally filtered.

    The predicate is an ordinary filter, so Spark pushes it into the scan
    (partition pruning and Parquet row-group skipping).
    """
    if "/" not in table and spark.catalog.tableExists(table):
        df = spark.table(table)
    else:
        df = spark.read.format(fmt).load(table)
    return df if predicate is None else df.where(predicate)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, asked of the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
