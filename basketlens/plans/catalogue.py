"""Catalogue jobs: applying the corrections feed, and features priced by the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import features as feat
from basketlens.operators.catalogue import (catalogue_state, catalogue_versions, current_catalogue, merge_states,
                                            price_as_of_purchase, upsert_catalogue)
from basketlens.operators.store import add_version, latest_version
from basketlens.plans.lines import clean_lines
from basketlens.plans.sql_fragments import LINES, features_cte
from basketlens.session import scratch_path
from basketlens.sources import tables


def merge_into_catalogue(spark: SparkSession, home: str, products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge a delivery of listings and revisions into the catalogue stored at ``home``.

    The first delivery creates it.  Revisions may come late, twice or in any order.  Returns
    the catalogue as it then stands.
    """
    number, stored = latest_version(spark, home)
    state = catalogue_state(products, revisions)
    return current_catalogue(add_version(spark, home, number + 1, state if stored is None else merge_states(stored, state)))


def catalogue_upsert(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Merge the product table and the corrections feed into the stored catalogue at ``home``."""
    return merge_into_catalogue(spark, home or scratch_path(spark, "catalogue"), tables.products(spark, data_dir),
                                tables.product_revisions(spark, data_dir))


def priced_as_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated purchase line at the price and category that its product had at the time."""
    versions = catalogue_versions(tables.products(spark, data_dir), tables.product_revisions(spark, data_dir))
    bought = clean_lines(tables.purchase_lines(spark, data_dir)).where("purchased_at is not null")
    return price_as_of_purchase(bought.select("line_id", "member_number", "purchased_at", "product_id", "items"), versions)


def features_current_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member features priced by the catalogue after applying the corrections feed."""
    cat = upsert_catalogue(tables.products(spark, data_dir),
                           tables.product_revisions(spark, data_dir))
    return feat.customer_features(tables.purchase_lines(spark, data_dir), cat)


# DuckDB restatements of the jobs above, used as independent checks.
CATALOGUE_UPSERT_SQL = """
WITH base AS (
    SELECT product_id, product_name, price, category FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id
            ORDER BY price DESC NULLS LAST, product_name ASC NULLS LAST,
                     category ASC NULLS LAST) AS rn
        FROM products) WHERE rn = 1
),
revs AS (SELECT DISTINCT * FROM product_revisions),
rev_name AS (
    SELECT product_id, product_name AS v FROM (
        SELECT product_id, product_name, row_number() OVER (PARTITION BY product_id
            ORDER BY revised_at DESC, revision_id DESC) AS rn
        FROM revs WHERE product_name IS NOT NULL) WHERE rn = 1
),
rev_price AS (
    SELECT product_id, price AS v FROM (
        SELECT product_id, price, row_number() OVER (PARTITION BY product_id
            ORDER BY revised_at DESC, revision_id DESC) AS rn
        FROM revs WHERE price IS NOT NULL) WHERE rn = 1
),
rev_category AS (
    SELECT product_id, category AS v FROM (
        SELECT product_id, category, row_number() OVER (PARTITION BY product_id
            ORDER BY revised_at DESC, revision_id DESC) AS rn
        FROM revs WHERE category IS NOT NULL) WHERE rn = 1
),
updated AS (SELECT product_id, max(revised_at) AS updated_at FROM revs GROUP BY product_id),
ids AS (SELECT product_id FROM base UNION SELECT product_id FROM updated)
SELECT ids.product_id,
       coalesce(n.v, b.product_name) AS product_name,
       CAST(coalesce(p.v, b.price) AS DECIMAL(10,2)) AS price,
       coalesce(c.v, b.category) AS category,
       u.updated_at
FROM ids
LEFT JOIN base b ON ids.product_id = b.product_id
LEFT JOIN rev_name n ON ids.product_id = n.product_id
LEFT JOIN rev_price p ON ids.product_id = p.product_id
LEFT JOIN rev_category c ON ids.product_id = c.product_id
LEFT JOIN updated u ON ids.product_id = u.product_id"""

FEATURES_CURRENT_CATALOGUE_SQL = (
    "WITH current_catalogue AS (" + CATALOGUE_UPSERT_SQL + "),"
    + features_cte("current_catalogue") + "\nSELECT * FROM features")

PRICED_AS_OF_PURCHASE_SQL = "WITH " + LINES + """,
base AS (
    SELECT product_id, price, category FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id
            ORDER BY price DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST) AS rn
        FROM products) WHERE rn = 1
),
revs AS (SELECT DISTINCT * FROM product_revisions),
applied AS (
    SELECT l.line_id, r.price, r.category,
           row_number() OVER (PARTITION BY l.line_id ORDER BY r.revised_at, r.revision_id) AS step
    FROM parsed l JOIN revs r ON r.product_id = l.product_id AND r.revised_at <= l.purchased_at
),
revised AS (
    SELECT line_id, arg_max(price, step) AS price, arg_max(category, step) AS category FROM applied GROUP BY line_id
)
SELECT l.line_id, l.member_number, l.purchased_at, l.product_id, l.items,
       CAST(coalesce(r.price, b.price) AS DECIMAL(10,2)) AS price, coalesce(r.category, b.category) AS category,
       CAST(l.items * coalesce(r.price, b.price) AS DECIMAL(38,2)) AS amount
FROM parsed l LEFT JOIN base b ON l.product_id = b.product_id LEFT JOIN revised r ON l.line_id = r.line_id
WHERE l.purchased_at IS NOT NULL"""
