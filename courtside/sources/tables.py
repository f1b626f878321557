"""Readers for the Parquet tables of a data folder.

Each reader returns a lazy DataFrame.  Selecting columns here (or later) lets
Catalyst prune the Parquet scan to the columns a job really uses, and filters
written downstream are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per logged point, markers, repeats and corrections included."""
    return read_table(spark, data_dir, "points")


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match as delivered; repeated rows are exact copies."""
    return read_table(spark, data_dir, "matches")


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player register, keyed by ``player_id``."""
    return read_table(spark, data_dir, "players")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of the scorers' CSV drop: ``file``, ``line_no``, ``line``."""
    return read_table(spark, data_dir, "landing_lines")


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` read as a stream of arriving Parquet files.

    The file source needs a folder or a glob; a one-character glob class on the
    table's own name lets it take a table stored as one file as well as a
    folder of files, with ``data_dir`` as the base path.
    """
    pattern = os.path.join(data_dir, f"{name}.parque[t]")
    reader = spark.readStream.schema(schema).option("basePath", data_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)
