"""Clustering jobs: scaling, k-means, Gaussian mixture, advice and predictions.

Every fit reads the stored member table; only model-sized state (means,
deviations, centres, mixture parameters, renumbering) reaches the driver.
Uploaded rows are scaled with the members' stored means and deviations and
labelled by native column expressions, so scoring needs no shuffle.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.rules import CLUSTER_PERSONAS, CLUSTER_STRATEGIES, lookup
from basketlens.operators.clustering import (Centroids, Mixture, fit_mixture, fixed_layout, kmeans_best_of,
                                             spend_order)
from basketlens.operators.features import FEATURES
from basketlens.operators.models import SegmentModel
from basketlens.operators.scaling import Standardizer
from basketlens.operators.staging import materialize
from basketlens.plans.common import MemberStudy
from basketlens.plans.sql_fragments import MEMBERS
from basketlens.session import scratch_path
from basketlens.sources import tables


class ClusterStudy(MemberStudy):
    """MemberStudy plus scaled vectors and the fitted clustering models."""

    k = 4
    seed = 42

    @cached_property
    def scaler(self) -> Standardizer:
        return Standardizer.fit(self.imputed, FEATURES, ddof=0)

    @cached_property
    def vectors(self) -> DataFrame:
        """member_number, monetary (raw) and the z-scored feature array."""
        imp = self.imputed
        return imp.select("member_number", "monetary",
                          self.scaler.vector().alias("features_array"))

    @cached_property
    def centroids(self) -> Centroids:
        """Centres of the best of ten k-means starts, numbered by ascending mean spend."""
        fit, _ = kmeans_best_of(self.vectors, k=self.k, starts=10, seed=self.seed)
        raw, _ = Centroids(list(range(len(fit.centres))), fit.centres.tolist()).nearest(F.col("features_array"))
        return Centroids.from_kmeans(fit, spend_order(self.vectors.withColumn("raw", raw), "raw"))

    @cached_property
    def kmeans_labels(self) -> DataFrame:
        """member_number, monetary, cluster (renumbered by ascending mean spend)."""
        return self.stored_model.predict_cluster(self.imputed, ["member_number", "monetary"])

    @cached_property
    def mixture(self) -> Mixture:
        """The Gaussian mixture of all members: fitted once, then found by later jobs."""
        path = self.kept_folder(f"mixture-{self.k}-{self.seed}", lambda new: fit_mixture(
            self.vectors, k=self.k, seed=self.seed).save(self.spark, new))
        return Mixture.load(self.spark, path)

    def fit_model(self) -> SegmentModel:
        """Scaler, k-means centres and RFM edges, fitted to the members."""
        return SegmentModel(self.scaler, self.centroids, self.rfm_model)

    @cached_property
    def stored_model(self) -> SegmentModel:
        """The fitted model, loaded from storage: only the first job on these inputs fits it."""
        path = self.kept_folder(f"segment-model-{self.k}-{self.seed}", lambda new: self.fit_model().save(self.spark, new))
        return SegmentModel.load(self.spark, path)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the four imputed member features with the population deviation."""
    st = ClusterStudy(spark, data_dir)
    return st.scaler.transform(st.imputed, ["member_number"])


def sample_scaled(imputed: DataFrame) -> DataFrame:
    """member_number, features (vector) z-scored with the sample deviation by MLlib."""
    asm = VectorAssembler(inputCols=[f"d_{c}" for c in FEATURES], outputCol="raw_features")
    base = imputed.select("member_number",
                          *[F.col(c).cast("double").alias(f"d_{c}") for c in FEATURES])
    assembled = asm.transform(base)
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                            withStd=True).fit(assembled)
    return scaler.transform(assembled).select("member_number", "features")


def standardize_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector z-scored with the sample deviation, as an array."""
    out = sample_scaled(MemberStudy(spark, data_dir).imputed)
    return out.select("member_number", vector_to_array("features").alias("scaled"))


def pca_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member on the two directions in which the z-scored features vary most.

    Only the features' covariances reach the driver.  The first axis points towards higher
    frequency, the second towards longer recency.
    """
    st = ClusterStudy(spark, data_dir)
    z = [F.element_at("features_array", i + 1) for i in range(len(FEATURES))]
    spread = st.vectors.agg(*(F.covar_pop(a, b) for a in z for b in z)).first()
    covariance = np.array([value or 0.0 for value in spread]).reshape(len(z), len(z))
    axes = np.linalg.eigh(covariance)[1][:, ::-1].T[:2]

    def place(axis: np.ndarray, towards: str) -> F.Column:
        sign = -1.0 if axis[FEATURES.index(towards)] < 0 else 1.0
        return sum(value * float(weight * sign) for value, weight in zip(z, axis))
    return st.vectors.select("member_number", place(axes[0], "frequency").alias("pc1"), place(axes[1], "recency").alias("pc2"))


def kmeans_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 4), best of ten seeded starts, on the z-scored features."""
    st = ClusterStudy(spark, data_dir)
    cluster, _ = st.centroids.nearest(F.col("features_array"))
    return st.vectors.select("member_number", cluster.alias("cluster"))


def kmeans_single(spark: SparkSession, data_dir: str | None, k: int = 4, seed: int = 42,
                  max_iter: int = 20, study: MemberStudy | None = None) -> DataFrame:
    """One-start k-means (at most 20 iterations) on sample-scaled vectors."""
    from pyspark.ml.clustering import KMeans
    st = study or MemberStudy(spark, data_dir)
    vecs = materialize(sample_scaled(st.imputed), "sample-scaled")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(fixed_layout(vecs.select("member_number", "features")))
    centers = Centroids(list(range(len(model.clusterCenters()))),
                        [list(map(float, c)) for c in model.clusterCenters()])
    cid, _ = centers.nearest(vector_to_array("features"))
    return vecs.select("member_number", cid.alias("cluster"))


def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-component full-covariance mixture; most probable component per member."""
    st = ClusterStudy(spark, data_dir)
    return st.mixture.label(st.vectors, "features_array", ["member_number"])


def cluster_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, mean spend and persona per k-means cluster (numbered by mean spend)."""
    lab = ClusterStudy(spark, data_dir).kmeans_labels
    return (lab.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.avg(F.col("monetary").cast("double")).alias("monetary_mean"))
            .withColumn("persona", lookup("cluster", CLUSTER_PERSONAS)))


def cluster_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's k-means cluster with its persona and strategy."""
    lab = ClusterStudy(spark, data_dir).kmeans_labels
    return lab.select("member_number", "cluster",
                      lookup("cluster", CLUSTER_PERSONAS).alias("persona"),
                      lookup("cluster", CLUSTER_STRATEGIES).alias("strategy"))


def _upload_values(spark: SparkSession, data_dir: str) -> DataFrame:
    up = tables.value_uploads(spark, data_dir)
    tables.require_columns(up, FEATURES, "value upload")
    return up


def predict_new_customers(spark: SparkSession, data_dir: str,
                          model_dir: str | None = None) -> DataFrame:
    """Label uploaded member values with the stored scaler and k-means centres.

    ``model_dir`` names a model saved before; without it, the one that belongs to the members
    of ``data_dir`` is used, and fitted only if no earlier job has stored it.
    """
    model = SegmentModel.load(spark, model_dir) if model_dir else ClusterStudy(spark, data_dir).stored_model
    return model.predict_cluster(_upload_values(spark, data_dir), ["row_id"])


def predict_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label uploaded member values with the fitted mixture: component and probabilities."""
    st = ClusterStudy(spark, data_dir)
    vec = st.stored_model.scaler.vector()
    valid = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x))
    rows = _upload_values(spark, data_dir).select("row_id", F.when(valid, vec).alias("features_array"))
    return st.mixture.label(rows, "features_array", ["row_id"])


def predict_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label uploaded member values with the nearest RFM-cluster centre in scaled space."""
    st = ClusterStudy(spark, data_dir)
    z = st.vectors.join(st.scored.select("member_number", "rfm_cluster"), "member_number")
    means = (z.groupBy("rfm_cluster")
             .agg(*[F.avg(F.element_at("features_array", i + 1)).alias(f"c{i}")
                    for i in range(len(FEATURES))])
             .orderBy("rfm_cluster").collect())
    cents = Centroids([int(r["rfm_cluster"]) for r in means],
                      [[float(r[f"c{i}"]) for i in range(len(FEATURES))] for r in means])
    up = _upload_values(spark, data_dir)
    cid, dist = cents.nearest(st.scaler.vector())
    return up.select("row_id", cid.alias("cluster"), dist.alias("distance"))


def predict_rfm_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploaded raw values with the members' stored quartile edges."""
    st = MemberStudy(spark, data_dir)
    up = _upload_values(spark, data_dir)
    clean = up.select("row_id", *[F.when(~F.isnan(c), F.col(c)).alias(c)
                                  for c in ["recency", "frequency", "monetary"]])
    return st.rfm_model.clusters(st.rfm_model.scores(clean, keep=["row_id"]))


def model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save scaler, k-means centres, renumbering and quartile edges together; reload;
    label every member with both and report the two results side by side."""
    st = ClusterStudy(spark, data_dir)
    saved = st.fit_model()
    path = model_dir or scratch_path(spark, "segment-model")
    saved.save(spark, path)
    loaded = SegmentModel.load(spark, path)
    imp = st.imputed
    a = saved.predict_cluster(imp, ["member_number"]).withColumnRenamed("cluster", "cluster_saved")
    b = loaded.predict_cluster(imp, ["member_number"]).withColumnRenamed("cluster",
                                                                         "cluster_loaded")
    ra = saved.rfm.scores(imp).select("member_number", F.col("rfm_score").alias("rfm_score_saved"))
    rb = loaded.rfm.scores(imp).select("member_number",
                                       F.col("rfm_score").alias("rfm_score_loaded"))
    return a.join(b, "member_number").join(ra, "member_number").join(rb, "member_number").select(
        "member_number", "cluster_saved", "cluster_loaded", "rfm_score_saved", "rfm_score_loaded")


# DuckDB restatements of the exact jobs above, used as independent checks.
_SCALED = MEMBERS + """,
dbl AS (
    SELECT member_number, CAST(recency AS DOUBLE) AS r, CAST(frequency AS DOUBLE) AS f,
           CAST(monetary AS DOUBLE) AS m, CAST(category_diversity AS DOUBLE) AS d
    FROM imputed
),
moments AS (
    SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf,
           avg(m) AS mm, stddev_pop(m) AS sm, avg(d) AS md, stddev_pop(d) AS sd,
           stddev_samp(r) AS tr, stddev_samp(f) AS tf, stddev_samp(m) AS tm,
           stddev_samp(d) AS td
    FROM dbl
),
z AS (
    SELECT member_number,
           CASE WHEN coalesce(sr, 0) = 0 THEN 0.0 ELSE (r - mr) / sr END AS z_recency,
           CASE WHEN coalesce(sf, 0) = 0 THEN 0.0 ELSE (f - mf) / sf END AS z_frequency,
           CASE WHEN coalesce(sm, 0) = 0 THEN 0.0 ELSE (m - mm) / sm END AS z_monetary,
           CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (d - md) / sd END AS z_category_diversity
    FROM dbl, moments
)"""

STANDARDIZE_FEATURES_SQL = "WITH " + _SCALED + "\nSELECT * FROM z"

STANDARDIZE_SAMPLE_SQL = "WITH " + _SCALED + """
SELECT member_number,
       [CASE WHEN coalesce(tr, 0) = 0 THEN 0.0 ELSE (r - mr) / tr END,
        CASE WHEN coalesce(tf, 0) = 0 THEN 0.0 ELSE (f - mf) / tf END,
        CASE WHEN coalesce(tm, 0) = 0 THEN 0.0 ELSE (m - mm) / tm END,
        CASE WHEN coalesce(td, 0) = 0 THEN 0.0 ELSE (d - md) / td END] AS scaled
FROM dbl, moments"""

PREDICT_RFM_CLUSTER_SQL = "WITH " + MEMBERS + """,
up AS (
    SELECT row_id,
           CASE WHEN isnan(recency) THEN NULL ELSE recency END AS recency,
           CASE WHEN isnan(frequency) THEN NULL ELSE frequency END AS frequency,
           CASE WHEN isnan(monetary) THEN NULL ELSE monetary END AS monetary
    FROM value_uploads
),
sc AS (
    SELECT row_id,
           CAST(4 - ((recency > re[1])::INT + (recency > re[2])::INT + (recency > re[3])::INT)
                AS INTEGER) AS r_score,
           CAST(1 + (frequency > fe[1])::INT + (frequency > fe[2])::INT + (frequency > fe[3])::INT
                AS INTEGER) AS f_score,
           CAST(1 + (monetary > me[1])::INT + (monetary > me[2])::INT + (monetary > me[3])::INT
                AS INTEGER) AS m_score
    FROM up, edges
),
tot AS (SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score FROM sc)
SELECT row_id, r_score, f_score, m_score, rfm_score,
       CAST((rfm_score > se[1])::INT + (rfm_score > se[2])::INT + (rfm_score > se[3])::INT
            AS INTEGER) AS rfm_cluster
FROM tot, score_edges"""

PREDICT_NEAREST_CENTROID_SQL = "WITH " + _SCALED + """,
cent AS (
    SELECT m.rfm_cluster AS cluster, avg(z.z_recency) AS c0, avg(z.z_frequency) AS c1,
           avg(z.z_monetary) AS c2, avg(z.z_category_diversity) AS c3
    FROM z JOIN members m USING (member_number) GROUP BY m.rfm_cluster
),
up AS (
    SELECT row_id,
           CASE WHEN isnan(recency) OR coalesce(sr, 0) = 0 THEN NULL ELSE (recency - mr) / sr END AS u0,
           CASE WHEN isnan(frequency) OR coalesce(sf, 0) = 0 THEN NULL ELSE (frequency - mf) / sf END AS u1,
           CASE WHEN isnan(monetary) OR coalesce(sm, 0) = 0 THEN NULL ELSE (monetary - mm) / sm END AS u2,
           CASE WHEN isnan(category_diversity) OR coalesce(sd, 0) = 0 THEN NULL
                ELSE (category_diversity - md) / sd END AS u3
    FROM value_uploads, moments
),
dist AS (
    SELECT row_id, cluster,
           (u0 - c0) * (u0 - c0) + (u1 - c1) * (u1 - c1) + (u2 - c2) * (u2 - c2)
           + (u3 - c3) * (u3 - c3) AS d2,
           row_number() OVER (PARTITION BY row_id ORDER BY
               (u0 - c0) * (u0 - c0) + (u1 - c1) * (u1 - c1) + (u2 - c2) * (u2 - c2)
               + (u3 - c3) * (u3 - c3), cluster) AS rn
    FROM up, cent
    WHERE u0 IS NOT NULL AND u1 IS NOT NULL AND u2 IS NOT NULL AND u3 IS NOT NULL
)
SELECT v.row_id, CAST(d.cluster AS INTEGER) AS cluster, sqrt(d.d2) AS distance
FROM value_uploads v LEFT JOIN dist d ON v.row_id = d.row_id AND d.rn = 1"""
