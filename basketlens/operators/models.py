"""The fitted segmentation model: scaler, k-means centres with their renumbering,
and RFM quartile edges, saved and loaded together."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.clustering import Centroids
from basketlens.operators.scaling import Standardizer
from basketlens.operators.scoring import RfmModel


@dataclass
class SegmentModel:
    scaler: Standardizer
    centroids: Centroids
    rfm: RfmModel

    def predict_cluster(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Nearest renumbered k-means centre of each row's scaled features; null when
        any feature is missing or NaN."""
        cid, _ = self.centroids.nearest(self.scaler.vector())
        return df.select(*keep, cid.alias("cluster"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write every part under ``path``, replacing an earlier model there."""
        self.scaler.save(spark, f"{path}/scaler")
        spark.createDataFrame(
            [(json.dumps({"ids": self.centroids.ids, "centers": self.centroids.centers}),)],
            "params string").coalesce(1).write.mode("overwrite").parquet(f"{path}/centroids")
        self.rfm.save(spark, f"{path}/rfm")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        c = json.loads(spark.read.parquet(f"{path}/centroids").first()["params"])
        return cls(Standardizer.load(spark, f"{path}/scaler"), Centroids(c["ids"], c["centers"]),
                   RfmModel.load(spark, f"{path}/rfm"))
