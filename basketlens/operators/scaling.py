"""Z-scoring of member features with stored means and deviations."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Standardizer:
    """Per-column mean and deviation (population for ddof=0, sample for ddof=1).

    A column whose deviation is 0 or undefined scales to 0 for every row.
    Fitting is one aggregate pass; only 2 numbers per column reach the driver.
    """

    cols: list[str]
    means: list[float]
    stds: list[float | None]
    ddof: int = 0

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str], ddof: int = 0) -> "Standardizer":
        dev = F.stddev_pop if ddof == 0 else F.stddev_samp
        aggs = []
        for c in cols:
            v = F.col(c).cast("double")
            aggs += [F.avg(v).alias(f"m_{c}"), dev(v).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        return cls(list(cols), [row[f"m_{c}"] for c in cols], [row[f"s_{c}"] for c in cols], ddof)

    def scaled(self, col: str, value: Column | None = None) -> Column:
        i = self.cols.index(col)
        v = (F.col(col) if value is None else value).cast("double")
        mean, std = self.means[i], self.stds[i]
        if std is None or not std == std or std == 0.0 or mean is None:
            return F.when(v.isNotNull() & ~F.isnan(v), F.lit(0.0))
        return (v - F.lit(float(mean))) / F.lit(float(std))

    def transform(self, df: DataFrame, keep: list[str], prefix: str = "z_") -> DataFrame:
        return df.select(*keep, *[self.scaled(c).alias(f"{prefix}{c}") for c in self.cols])

    def vector(self, df: DataFrame | None = None) -> Column:
        """The scaled columns as one array<double> column."""
        return F.array(*[self.scaled(c) for c in self.cols])

    def to_json(self) -> str:
        return json.dumps({"cols": self.cols, "means": self.means, "stds": self.stds,
                           "ddof": self.ddof})

    @classmethod
    def from_json(cls, text: str) -> "Standardizer":
        d = json.loads(text)
        return cls(d["cols"], d["means"], d["stds"], d["ddof"])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "params string").coalesce(1) \
            .write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Standardizer":
        return cls.from_json(spark.read.parquet(path).first()["params"])
