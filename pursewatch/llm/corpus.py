"""Readers for a corpus directory, where each table is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pursewatch.primitives.sizing import repartition_if_small
from pursewatch.primitives.storage import literally


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the given corpus table."""
    return spark.read.parquet(literally(f"{data_dir}/{table_name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few files to use all cores."""
    return repartition_if_small(read(spark, data_dir, "documents"))
