"""Streaming ingestion of purchase lines with exactly-once table updates.

Purchase-line files land in a folder in load order.  A file-source stream
reads them in micro-batches; ``foreachBatch`` turns each batch into updates of
these tables under ``out_dir``:

* ``counted``: the ledger, which holds the id of every line that ever came.
* ``clean``: one row per line id with a parseable purchase time, partitioned
  by purchase month and ingest epoch; ``quarantine``: lines whose date does
  not parse, by epoch.
* ``members`` and ``months``: what each epoch adds to the member aggregates
  and to the monthly lines, joined rows and spend.

A copy of a line is recognised by its id alone, however late it arrives and
whatever else in it has changed.  Tills hand out ids in sequence, so the ledger
is partitioned by ranges of ids: a batch reads the few ranges that its own ids
fall into, not the line table and not the whole ledger.

Every write of epoch e replaces only epoch e's output and depends only on
earlier epochs, so a batch that runs again after a failure gives the same
tables.  Stream progress is kept in the checkpoint folder; stopping and
restarting resumes without loss or doubles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import year_month
from basketlens.operators.features import aggregate_members, combine_aggregates
from basketlens.operators.lines import catalogue_summary, line_measures
from basketlens.operators.store import read_if_stored
from basketlens.plans.lines import CLEAN_COLUMNS, clean_lines
from basketlens.plans.sql_fragments import LINES
from basketlens.sources import tables


#: Line ids per partition of the ledger.
LEDGER_RANGE = 1 << 22
#: Epochs after which their additions are summed up in one table.
SUM_UP_EVERY = 16


def _write_epoch(df: DataFrame, path: str, epoch: int, *partitions: str) -> None:
    """Store ``df`` as the output of ``epoch``, in place of what an earlier attempt wrote."""
    (df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "epoch").parquet(path))


class RunningTotals:
    """A table of totals that grows by what each epoch adds.

    An epoch writes its additions alone.  Every ``SUM_UP_EVERY`` epochs they are summed up, so
    readers add up few tables however long the stream has run.
    """

    def __init__(self, path: str, combine: Callable[[DataFrame], DataFrame]):
        self.path, self.combine = path, combine

    def add(self, additions: DataFrame, epoch: int) -> None:
        _write_epoch(additions, f"{self.path}/added", epoch)
        if epoch % SUM_UP_EVERY == SUM_UP_EVERY - 1:
            _write_epoch(self.upto(additions.sparkSession, epoch), f"{self.path}/summed", epoch)

    def upto(self, spark: SparkSession, epoch: int | None = None) -> DataFrame:
        """The totals after ``epoch``, or after the latest one."""
        added = spark.read.parquet(f"{self.path}/added")
        summed = read_if_stored(spark, f"{self.path}/summed")
        base = None
        if summed is not None:
            earlier = summed if epoch is None else summed.where(F.col("epoch") < epoch)
            base = earlier.agg(F.max("epoch")).first()[0]
        if epoch is not None:
            added = added.where(F.col("epoch") <= epoch)
        if base is not None:
            added = added.where(F.col("epoch") > base).unionByName(summed.where(F.col("epoch") == base))
        return self.combine(added.drop("epoch"))


MONTH_COLUMNS = ["year_month", "lines", "joined_rows", "amount"]


def monthly_totals(measured: DataFrame) -> DataFrame:
    """lines, joined rows and spend per purchase month (lines with a purchase time)."""
    return (measured.where(F.col("purchased_at").isNotNull())
            .groupBy(year_month("purchased_at").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("joined_rows").cast("long").alias("joined_rows"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")))


def combine_months(months: DataFrame) -> DataFrame:
    return (months.groupBy("year_month")
            .agg(F.sum("lines").cast("long").alias("lines"),
                 F.sum("joined_rows").cast("long").alias("joined_rows"),
                 F.sum("amount").cast("decimal(38,2)").alias("amount")))


def _id_range() -> Column:
    return F.floor(F.col("line_id") / LEDGER_RANGE)


class LineIngest:
    """The per-batch update of the ledger and of the clean, quarantine, member and month tables."""

    def __init__(self, out_dir: str, products: DataFrame):
        self.out = out_dir.rstrip("/")
        self.products = products
        self.member_totals = RunningTotals(f"{self.out}/members", combine_aggregates)
        self.month_totals = RunningTotals(f"{self.out}/months", combine_months)

    @property
    def clean_path(self) -> str:
        return f"{self.out}/clean"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out}/quarantine"

    @property
    def ledger_path(self) -> str:
        return f"{self.out}/counted"

    def new_lines(self, lines: DataFrame, epoch: int) -> DataFrame:
        """The lines of a cleaned batch whose ids no earlier epoch has counted."""
        counted = read_if_stored(lines.sparkSession, self.ledger_path)
        if counted is None:
            return lines
        ranges = [r[0] for r in lines.select(_id_range()).distinct().collect()]
        seen = counted.where(F.col("id_range").isin(ranges) & (F.col("epoch") < epoch)).select("line_id")
        return lines.join(seen, "line_id", "left_anti")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        lines = clean_lines(batch).persist()
        fresh = self.new_lines(lines, epoch).persist()
        try:
            _write_epoch(fresh.where(F.col("purchased_at").isNotNull()).select(*CLEAN_COLUMNS),
                         self.clean_path, epoch, "purchase_month")
            _write_epoch(fresh.where(F.col("purchased_at").isNull())
                         .select("line_id", "member_number", "purchase_date", "product_id", "items", "loaded_at"),
                         self.quarantine_path, epoch)
            measured = line_measures(fresh.select("line_id", "member_number", "purchased_at",
                                                  "product_id", "items"), catalogue_summary(self.products))
            self.member_totals.add(aggregate_members(measured), epoch)
            self.month_totals.add(monthly_totals(measured), epoch)
            _write_epoch(fresh.select("line_id", _id_range().alias("id_range")), self.ledger_path, epoch, "id_range")
        finally:
            fresh.unpersist()
            lines.unpersist()

    def members(self, spark: SparkSession) -> DataFrame:
        return self.member_totals.upto(spark)

    def months(self, spark: SparkSession) -> DataFrame:
        return self.month_totals.upto(spark).select(*MONTH_COLUMNS)

    def clean(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.clean_path).select(*CLEAN_COLUMNS)


def run_line_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    products: DataFrame, max_files_per_trigger: int = 1) -> None:
    """Process every file now in ``landing_dir`` (in arrival order), then stop.

    Progress is kept in ``checkpoint_dir``; calling again later resumes with
    the files that landed since, without reprocessing or skipping any.
    """
    sink = LineIngest(out_dir, products)
    stream = (spark.readStream.schema(tables.PURCHASE_LINES)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# DuckDB restatement of the monthly table after the whole input has arrived.
STREAMING_MONTHLY_SPEND_SQL = "WITH " + LINES + """
SELECT strftime(l.purchased_at, '%Y-%m') AS year_month, count(DISTINCT l.line_id) AS lines,
       count(*) AS joined_rows,
       CAST(coalesce(sum(l.items * c.price), 0) AS DECIMAL(38,2)) AS amount
FROM parsed l LEFT JOIN products c ON l.product_id = c.product_id
WHERE l.purchased_at IS NOT NULL
GROUP BY 1"""
