"""Products bought by the same members: bundles, and what to recommend to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.operators.lines import distinct_lines
from basketlens.operators.staging import materialize
from basketlens.plans.sql_fragments import LINES
from basketlens.sources import tables

#: Products of one member that a task pairs with all others of that member.
BASKET_PART = 256
#: Members with at most so many products are served from the first partners of each product.
SMALL_BASKET = 64
#: Products whose first partners are sent to every task.  A larger catalogue is joined instead.
SENT_PRODUCTS = 50_000


def products_bought(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``member_number, product_id``: each catalogued product that a member bought, once."""
    bought = distinct_lines(lines.select("line_id", "member_number", "product_id", "loaded_at"))
    return (bought.where("member_number is not null").select("member_number", "product_id").distinct()
            .join(products.select("product_id").distinct(), "product_id", "left_semi").select("member_number", "product_id"))


def bought_together(bought: DataFrame, min_buyers: int) -> DataFrame:
    """Ordered pairs of products that ``min_buyers`` members both bought, with their figures.

    Products with fewer buyers can't be in a pair and go first.  The pairs of a member with a
    large basket, such as a house card, are counted by several tasks, and counts are summed
    before they are shuffled.
    """
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= min_buyers)
    often = bought.join(buyers, "product_id", "left_semi")
    parts = often.groupBy("member_number").agg(F.ceil(F.count("*") / BASKET_PART).alias("parts"))
    split = often.join(parts, "member_number")
    one = split.select("member_number", "product_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"))
    other = split.select("member_number", F.col("product_id").alias("other_product_id"),
                         F.explode(F.expr("sequence(0L, parts - 1L)")).alias("part"))
    shared = (one.join(other, ["member_number", "part"]).where("product_id < other_product_id")
              .groupBy("product_id", "other_product_id").agg(F.count("*").alias("shared_buyers"))
              .where(F.col("shared_buyers") >= min_buyers))
    both = F.array(F.struct("product_id", "other_product_id"),
                   F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))
    members = bought.select(F.count_distinct("member_number")).scalar()
    return (shared.select("shared_buyers", F.inline(both)).join(buyers, "product_id")
            .join(buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers")), "other_product_id")
            .select("product_id", "other_product_id", "buyers", "shared_buyers",
                    (F.col("shared_buyers") / F.col("buyers")).alias("confidence"),
                    (F.col("shared_buyers") * members / (F.col("buyers").cast("double") * F.col("other_buyers"))).alias("lift")))


def recommended(bought: DataFrame, pairs: DataFrame, count: int) -> DataFrame:
    """``member_number, rank, product_id, score``: each member's ``count`` best products not bought yet.

    A member with s products has bought at most s - 1 of the partners of any one of them, so
    the first s - 1 + ``count`` partners of each hold all that can be recommended.
    """
    partners = pairs.select("product_id", "other_product_id", "confidence", F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("confidence"), "other_product_id")).alias("place"))
    # Offers are many times the products bought.  They stay in the task that holds their member.
    baskets = bought.groupBy("member_number").agg(F.collect_list("product_id").alias("own")).withColumn("size", F.size("own"))
    first = (partners.where(F.col("place") < SMALL_BASKET + count).groupBy("product_id")
             .agg(F.array_sort(F.collect_list(F.struct("place", "other_product_id", "confidence"))).alias("partners")))
    if pairs.select("product_id").distinct().count() <= SENT_PRODUCTS:
        first = F.broadcast(first)
    offer = F.explode(F.slice("partners", F.lit(1), F.col("size") - 1 + count)).alias("offer")
    small = (baskets.where(F.col("size") <= SMALL_BASKET).select("*", F.explode("own").alias("product_id"))
             .join(first, "product_id").select("member_number", "own", offer)
             .where(~F.array_contains("own", F.col("offer.other_product_id")))
             .groupBy("member_number", F.col("offer.other_product_id").alias("product_id")).agg(F.max("offer.confidence").alias("score")))

    known = partners.groupBy("product_id").agg(F.max("place").alias("partners"))
    looked_at = F.sequence(F.lit(1), F.least(F.col("size") - 1 + count, "partners").cast("int"))
    large = (baskets.where(F.col("size") > SMALL_BASKET).select("member_number", "size", F.explode("own").alias("product_id"))
             .join(known, "product_id").select("member_number", "product_id", F.explode(looked_at).alias("place"))
             .join(partners, ["product_id", "place"])
             .groupBy("member_number", F.col("other_product_id").alias("product_id")).agg(F.max("confidence").alias("score"))
             .join(bought, ["member_number", "product_id"], "left_anti"))

    best = Window.partitionBy("member_number").orderBy(F.desc("score"), "product_id")
    ranked = [offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count) for offers in (small, large)]
    return ranked[0].unionByName(ranked[1]).select("member_number", "rank", "product_id", "score")


def _stored_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(products_bought(tables.purchase_lines(spark, data_dir), tables.products(spark, data_dir)), "baskets")


def bundle_pairs(spark: SparkSession, data_dir: str, min_buyers: int = 5) -> DataFrame:
    """Products bought by the same members, with confidence and lift, for bundles."""
    return bought_together(_stored_baskets(spark, data_dir), min_buyers)


def product_recommendations(spark: SparkSession, data_dir: str, min_buyers: int = 5, count: int = 5) -> DataFrame:
    """For each member the products that buyers of their products buy most, but they never did."""
    bought = _stored_baskets(spark, data_dir)
    return recommended(bought, materialize(bought_together(bought, min_buyers), "bundles"), count)


# DuckDB restatements of the jobs above, used as independent checks.
_PAIRS = "WITH " + LINES + """,
bought AS (SELECT DISTINCT member_number, product_id FROM lines
           WHERE member_number IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared
    FROM bought a JOIN bought b ON a.member_number = b.member_number AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id HAVING count(*) >= 5
),
bundles AS (
    SELECT p.product_id, p.other_product_id, x.n AS buyers, p.shared AS shared_buyers,
           p.shared / x.n AS confidence,
           (p.shared / x.n) / (y.n / (SELECT count(DISTINCT member_number) FROM bought)) AS lift
    FROM pairs p JOIN buyers x ON x.product_id = p.product_id JOIN buyers y ON y.product_id = p.other_product_id
)"""

BUNDLE_PAIRS_SQL = _PAIRS + "\nSELECT * FROM bundles"

PRODUCT_RECOMMENDATIONS_SQL = _PAIRS + """,
offers AS (
    SELECT b.member_number, p.other_product_id AS product_id, max(p.confidence) AS score
    FROM bought b JOIN bundles p ON p.product_id = b.product_id GROUP BY ALL
),
ranked AS (
    SELECT member_number, row_number() OVER (PARTITION BY member_number ORDER BY score DESC, product_id) AS rank,
           product_id, score
    FROM offers o ANTI JOIN bought b ON b.member_number = o.member_number AND b.product_id = o.product_id
)
SELECT * FROM ranked WHERE rank <= 5"""
