"""Readers for the tables in a corpus folder, each a Parquet file or folder named `NAME.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id`, plus `quality` and `toxic` as 0 or 1."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{folder}/pages.parquet")
