"""Headed CSV files: reading them by column name and writing them with ``NA`` for missing values."""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
}

#: The folder of a season, ``2019`` or ``season=2019``; the innermost one counts.
SEASON_FOLDER = r"^.*/(?:season=)?(\d{4})/"


def header_names(line: str) -> list[str]:
    """Column names of a header line, without quotes, outer blanks and byte-order mark."""
    return [name.strip() for name in next(csv.reader([line.removeprefix("\ufeff")], skipinitialspace=True), [])]


def read_csv(
    spark: SparkSession, path: str | list[str], schema: T.StructType, header: str | None = None, skip_repeated_headers: bool = False
) -> DataFrame:
    """Reads headed CSVs (files or folders of one layout) and binds columns by header name.

    Every column is read as text, picked by the place of its name in the header
    and cast; a wanted column missing from the header is null, and text that
    does not parse as the wanted type is null.  Of columns with the same name
    the first counts.  Empty text is missing.  ``header`` is the header line, if
    it is known already.  ``skip_repeated_headers`` leaves out rows that are the
    header once more, as in files that were joined end to end.
    """
    if header is None:
        first = spark.read.option("recursiveFileLookup", "true").text(path).first()
        header = first.value if first else ""
    names = header_names(header)
    by_place = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(max(1, len(names)))])
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(by_place).csv(path)
    if skip_repeated_headers:
        repeats = [F.translate(f"c{i}", "\ufeff", "").eqNullSafe(F.lit(name or None)) for i, name in enumerate(names)]
        raw = raw.filter(~reduce(Column.__and__, repeats, F.lit(bool(repeats))))
    columns = []
    for field in schema.fields:
        text = F.nullif(F.col(f"c{names.index(field.name)}"), F.lit("")) if field.name in names else F.lit(None).cast("string")
        columns.append((text if field.dataType == T.StringType() else text.try_cast(field.dataType)).alias(field.name))
    return raw.select(*columns)


def csv_layouts(spark: SparkSession, folder: str, ending: str) -> dict[str, list[str]]:
    """CSV files below ``folder`` by their header line, found in one job for all of them.

    ``ending`` is that of a file's name, or of a folder that holds one file in parts,
    at any depth.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    path = F.col("_metadata.file_path")
    starts = lines.filter(path.rlike(f"{re.escape(ending)}(/.*)?$") & (F.col("_metadata.file_block_start") == 0))
    headers = starts.groupBy(path.alias("path")).agg(F.first("value").alias("header"))
    layouts: dict[str, list[str]] = {}
    for row in sorted(headers.collect()):
        layouts.setdefault(row.header.removeprefix("\ufeff"), []).append(row.path)
    return layouts


def read_seasons(spark: SparkSession, folder: str, ending: str, schema: T.StructType) -> DataFrame:
    """Every CSV below ``folder`` whose name ends with ``ending``, with the ``season`` of its folder.

    Each file is read by its own header.  Files with the same header are read
    together, so jobs and plan grow with the number of layouts, not of files.
    Header lines repeated further down are no rows.
    """
    season = F.regexp_extract("_metadata.file_path", SEASON_FOLDER, 1).try_cast("int")
    frames = [
        read_csv(spark, paths, schema, header, skip_repeated_headers=True).withColumn("season", season)
        for header, paths in csv_layouts(spark, folder, ending).items()
    ]
    empty = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("season", T.IntegerType())]))
    return reduce(DataFrame.unionByName, frames) if frames else empty


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrites ``path`` with a headed CSV where missing values are ``NA``.

    Every value is quoted and written untrimmed, so text with blanks at its
    ends reads back unchanged.  By default every task writes its own part file
    (each with the header), so
    the export scales with the cluster.  ``single_file`` funnels all rows
    through one task to produce one file, which is only sensible for small
    exports.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("nullValue", "NA")
        .option("quoteAll", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
