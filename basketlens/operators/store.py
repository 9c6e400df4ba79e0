"""Results that jobs share: stored once and found again while their input files stay the same.

What a result was made from is told by the paths, sizes and modification times of its input
files.  A changed, added or removed file gives another fingerprint and so a new result.  Each
writer uses a folder of its own and announces it when it is complete, so a reader never meets a
half-written result and two jobs that build the same one don't disturb each other.

Results lie under the cluster's shared folder and are never removed by this module.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import shared_dir


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first rows.  A table that is there but
    can't be read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def fingerprint(spark: SparkSession, inputs: list[str]) -> str:
    """A name for the present state of the input files.  Files are listed, not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(inputs)
             .select(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)").alias("h")).coalesce(64))
    count, total, mixed = files.agg(F.count("*"), F.sum("h"), F.bit_xor(F.col("h").cast("long"))).first()
    return f"{count}-{int(total or 0) & (1 << 64) - 1:016x}{(mixed or 0) & (1 << 64) - 1:016x}"


def kept(spark: SparkSession, name: str, inputs: list[str], write: Callable[[str], None]) -> str:
    """The folder of the result ``name`` for these input files, written by ``write(folder)`` if
    no earlier job has.

    ``name`` must also tell apart different settings and layouts of the result.
    """
    home = f"{shared_dir(spark)}/basketlens/kept/{name}-{fingerprint(spark, inputs)}"
    complete = read_if_stored(spark, f"{home}/complete")
    folder = None if complete is None else complete.agg(F.min("folder")).first()[0]
    if folder is None:
        folder = uuid.uuid4().hex
        write(f"{home}/{folder}")
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(f"{home}/complete")
    return f"{home}/{folder}"


def kept_table(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table ``name`` for these input files, built only if no earlier job has."""
    return spark.read.parquet(kept(spark, name, inputs, lambda path: build().write.parquet(path)))


def latest_version(spark: SparkSession, home: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest version of a table kept by ``add_version``; 0 and None before the first."""
    versions = read_if_stored(spark, f"{home}/versions")
    newest = None if versions is None else versions.agg(F.max(F.struct("number", "folder"))).first()[0]
    return (newest["number"], spark.read.parquet(f"{home}/{newest['folder']}")) if newest else (0, None)


def add_version(spark: SparkSession, home: str, number: int, table: DataFrame) -> DataFrame:
    """Store ``table`` as version ``number`` and return it as stored.

    It is announced once it is complete: readers, and a job that is run again after a
    failure, find the version before it until then.  One job at a time may write.
    """
    folder = uuid.uuid4().hex
    table.write.parquet(f"{home}/{folder}")
    spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(f"{home}/versions")
    return spark.read.parquet(f"{home}/{folder}")
