"""Member feature jobs: features, imputation and a partial catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import features as feat
from basketlens.plans.common import MemberStudy, materialize
from basketlens.plans.sql_fragments import LINES, features_cte
from basketlens.sources import tables


def customer_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-member recency, frequency, spend and category diversity.

    The table is stored where all member jobs find it; ``out_dir`` gets a copy.
    """
    features = MemberStudy(spark, data_dir).features
    return materialize(features, "customer-features", out_dir) if out_dir else features


def member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per member and month: the stored table behind member features, trends and reports."""
    return MemberStudy(spark, data_dir).months.where("member_number is not null")


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member features with missing recency set to the largest and other gaps to 0."""
    return MemberStudy(spark, data_dir).imputed


def features_partial_catalogue(spark: SparkSession, data_dir: str,
                               low: int = 300_000, high: int = 699_999) -> DataFrame:
    """Member features when only products with ids in [low, high] are catalogued."""
    cat = tables.products(spark, data_dir).where(F.col("product_id").between(low, high))
    return feat.customer_features(tables.purchase_lines(spark, data_dir), cat)


# DuckDB restatements of the jobs above, used as independent checks.
CUSTOMER_FEATURES_SQL = "WITH " + features_cte() + "\nSELECT * FROM features"

MEMBER_MONTHS_SQL = "WITH " + LINES + """
SELECT l.member_number, strftime(l.purchased_at, '%Y-%m') AS year_month,
       count(DISTINCT l.line_id) AS lines, count(l.product_id) AS frequency,
       CAST(coalesce(sum(l.items * c.price), 0) AS DECIMAL(38,2)) AS amount,
       coalesce(list_sort(array_agg(DISTINCT c.category) FILTER (WHERE c.category IS NOT NULL)),
                []) AS categories,
       max(l.purchased_at) AS last_purchased_at
FROM parsed l LEFT JOIN products c ON l.product_id = c.product_id
WHERE l.member_number IS NOT NULL
GROUP BY 1, 2"""

IMPUTE_FEATURES_SQL = "WITH " + features_cte() + """
SELECT member_number,
       coalesce(recency, (SELECT max(recency) FROM features)) AS recency,
       coalesce(frequency, 0) AS frequency,
       CAST(coalesce(monetary, 0) AS DECIMAL(38,2)) AS monetary,
       coalesce(category_diversity, 0) AS category_diversity
FROM features"""

FEATURES_PARTIAL_CATALOGUE_SQL = (
    "WITH partial_catalogue AS (SELECT * FROM products "
    "WHERE product_id BETWEEN 300000 AND 699999),"
    + features_cte("partial_catalogue") + "\nSELECT * FROM features")
