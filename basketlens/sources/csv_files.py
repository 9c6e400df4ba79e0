"""Headed CSV files read into typed columns that are found by header."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for a field without text, so that every word, NULL too, and quoted empty text stay text.
_ABSENT = "\0"


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all files in ``folder``; their content isn't read."""
    return sorted(r["path"] for r in spark.read.format("binaryFile").load(folder).select("path").collect())


def read_headed_csv(spark: SparkSession, files: list[str], columns: dict[str, str]) -> DataFrame:
    """``columns`` (SQL types by header) and ``file_name`` from UTF-8 CSV files.

    Files may order their columns differently and hold others; one that lacks a column fails
    the job before any work, naming both.  Text may hold line breaks within quotes, so a file
    is read by one task: deliver large tables as many files.
    """
    def reader():
        return (spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True).option("escape", '"')
                .option("nullValue", _ABSENT).option("emptyValue", "").option("mode", "FAILFAST"))

    by_header = defaultdict(list)
    for file in files:
        header = tuple(reader().csv(file).columns)
        missing = [name for name in columns if name not in header]
        if missing:
            raise ValueError(f"{file.rsplit('/', 1)[-1]} lacks required column(s): {', '.join(missing)}")
        by_header[header].append(file)
    result = spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in columns.items()) + ", file_name string")
    for header, group in by_header.items():
        text = T.StructType([T.StructField(name, T.StringType()) for name in header])
        part = reader().schema(text).csv(group).select(
            *(F.col(f"`{name}`").cast(kind).alias(name) for name, kind in columns.items()), F.col("_metadata.file_name").alias("file_name"))
        result = result.unionByName(part)
    return result
