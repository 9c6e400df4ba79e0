"""Jobs about who buys what, and about members unlike all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.operators.features import FEATURES
from basketlens.operators.lines import distinct_lines
from basketlens.operators.quantiles import QuantileEdges
from basketlens.plans.common import MemberStudy
from basketlens.plans.sql_fragments import MEMBERS


def tier_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more or less than other members each RFM tier buys of each product category.

    ``lift`` is the share of the tier's members who bought from the category, over the share
    of all members who did.  Purchases are added up per member before members meet their tier.
    """
    st = MemberStudy(spark, data_dir)
    listed = (st.products.where("product_id is not null and category is not null")
              .groupBy("product_id", "category").agg(F.sum("price").alias("price")))
    bought = (distinct_lines(st.lines.select("line_id", "member_number", "product_id", "items", "loaded_at"))
              .where("member_number is not null").join(listed, "product_id")
              .groupBy("member_number", "category").agg(F.sum(F.col("items") * F.col("price")).alias("amount")))
    tiers = st.scored.select("member_number", "segment")
    sizes = tiers.groupBy("segment").agg(F.count("*").alias("size"))
    members = sizes.select(F.sum("size")).scalar()
    mix = (bought.join(tiers, "member_number").groupBy("segment", "category")
           .agg(F.count("*").alias("buyers"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")))
    all_buyers = F.sum("buyers").over(Window.partitionBy("category"))
    share = F.col("buyers") / F.col("size")
    return (mix.withColumn("share_of_all", all_buyers / members).join(F.broadcast(sizes), "segment")  # four tiers
            .select("segment", "category", "buyers", share.alias("buyer_share"), (share / F.col("share_of_all")).alias("lift"), "amount"))


def outlier_members(spark: SparkSession, data_dir: str, width: float = 3.0) -> DataFrame:
    """Members with a feature more than ``width`` quartile distances outside the middle half.

    One row per member and such feature, with the value and the bounds that it breaks.
    """
    members = MemberStudy(spark, data_dir).imputed
    edges = QuantileEdges.fit(members, FEATURES, probs=(0.25, 0.75)).edges
    bounds = {f: (q[0] - width * (q[1] - q[0]), q[1] + width * (q[1] - q[0])) for f, q in edges.items() if q}
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                                *[F.lit(bound).cast("double").alias(name) for name, bound in zip(("lower", "upper"), bounds.get(f, (None, None)))])
                       for f in FEATURES])
    return (members.select("member_number", F.explode(values).alias("found")).select("member_number", "found.*")
            .where("value < lower or value > upper"))


# DuckDB restatements of the jobs above, used as independent checks.
TIER_CATEGORY_MIX_SQL = "WITH " + MEMBERS + """,
bought AS (
    SELECT m.segment, j.member_number, j.category, j.items * j.price AS amount
    FROM joined j JOIN members m USING (member_number) WHERE j.category IS NOT NULL
),
sizes AS (SELECT segment, count(*) AS size FROM members GROUP BY segment),
all_buyers AS (SELECT category, count(DISTINCT member_number) AS buyers FROM bought GROUP BY category),
mix AS (
    SELECT segment, category, count(DISTINCT member_number) AS buyers, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
    FROM bought GROUP BY segment, category
)
SELECT segment, category, x.buyers, x.buyers / size AS buyer_share,
       (x.buyers / size) / (a.buyers / (SELECT count(*) FROM members)) AS lift, amount
FROM mix x JOIN sizes USING (segment) JOIN all_buyers a USING (category)"""

OUTLIER_MEMBERS_SQL = "WITH " + MEMBERS + """,
long_features AS (
    SELECT member_number, unnest(['recency', 'frequency', 'monetary', 'category_diversity']) AS feature,
           unnest([CAST(recency AS DOUBLE), CAST(frequency AS DOUBLE), CAST(monetary AS DOUBLE), CAST(category_diversity AS DOUBLE)]) AS value
    FROM imputed
),
quartiles AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long_features GROUP BY feature),
bounds AS (SELECT feature, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper FROM quartiles)
SELECT member_number, feature, value, lower, upper FROM long_features JOIN bounds USING (feature)
WHERE value < lower OR value > upper"""
