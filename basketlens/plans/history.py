"""Jobs that follow members through time: tier migration and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.history import cohort_activity, tier_moves, tiers_by_month
from basketlens.plans.common import MemberStudy
from basketlens.plans.sql_fragments import LINES, bins


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tier of every member as of every month, as stored for later jobs."""
    st = MemberStudy(spark, data_dir)
    return st.kept("tier-history", lambda: tiers_by_month(st.months))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members moving between RFM tiers from month to month, those who stay included."""
    return tier_moves(tier_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase: how many members still buy in every later month, and for how much."""
    return cohort_activity(MemberStudy(spark, data_dir).months)


# DuckDB restatements of the jobs above, used as independent checks.  This one builds the
# features of each month from scratch, out of all lines up to its end.
SEGMENT_MIGRATION_SQL = "WITH " + LINES + f""",
dated AS (
    SELECT l.*, c.price, strftime(l.purchased_at, '%Y-%m') AS ym
    FROM parsed l LEFT JOIN products c ON l.product_id = c.product_id
    WHERE l.purchased_at IS NOT NULL
),
months AS (SELECT ym AS month, row_number() OVER (ORDER BY ym) AS place FROM (SELECT DISTINCT ym FROM dated)),
anchors AS (SELECT month, max(purchased_at) AS a FROM months JOIN dated ON ym <= month GROUP BY month),
features AS (
    SELECT month, member_number,
           CAST(floor((epoch_us(any_value(a)) - epoch_us(max(purchased_at))) / 86400000000.0) AS DOUBLE) AS recency,
           CAST(count(product_id) AS DOUBLE) AS frequency,
           CAST(CAST(coalesce(sum(items * price), 0) AS DECIMAL(38,2)) AS DOUBLE) AS monetary
    FROM months JOIN anchors USING (month) JOIN dated ON ym <= month
    WHERE member_number IS NOT NULL GROUP BY month, member_number
),
edges AS (
    SELECT month, quantile_cont(recency, [0.25, 0.5, 0.75]) AS re, quantile_cont(frequency, [0.25, 0.5, 0.75]) AS fe,
           quantile_cont(monetary, [0.25, 0.5, 0.75]) AS me
    FROM features GROUP BY month
),
scores AS (
    SELECT month, member_number,
           6 - {bins('recency', 're')} + {bins('frequency', 'fe')} + {bins('monetary', 'me')} AS score
    FROM features JOIN edges USING (month)
),
history AS (
    SELECT place, month, member_number,
           CASE WHEN score >= 10 THEN 'VIP' WHEN score >= 7 THEN 'Loyal Customers'
                WHEN score >= 4 THEN 'Ordinary Buyers' ELSE 'Lost Customers' END AS segment
    FROM scores JOIN months USING (month)
)
SELECT h.month AS year_month, b.segment AS from_segment, h.segment AS to_segment, count(*) AS members
FROM history h LEFT JOIN history b ON b.member_number = h.member_number AND b.place = h.place - 1
GROUP BY 1, 2, 3"""

COHORT_RETENTION_SQL = "WITH " + LINES + """,
bought AS (
    SELECT l.member_number, strftime(l.purchased_at, '%Y-%m') AS year_month, l.items * c.price AS amount
    FROM parsed l LEFT JOIN products c ON l.product_id = c.product_id
    WHERE l.purchased_at IS NOT NULL AND l.member_number IS NOT NULL
),
cohorts AS (SELECT member_number, min(year_month) AS cohort_month FROM bought GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS members FROM cohorts GROUP BY 1),
months AS (SELECT DISTINCT year_month FROM bought),
active AS (
    SELECT cohort_month, year_month, count(DISTINCT member_number) AS active, sum(amount) AS amount
    FROM bought JOIN cohorts USING (member_number) GROUP BY 1, 2
)
SELECT s.cohort_month, m.year_month,
       CAST(date_diff('month', CAST(s.cohort_month || '-01' AS DATE), CAST(m.year_month || '-01' AS DATE)) AS INTEGER) AS months_since,
       s.members, coalesce(a.active, 0) AS active, coalesce(a.active, 0) / s.members AS retention,
       CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS amount
FROM sizes s JOIN months m ON m.year_month >= s.cohort_month
LEFT JOIN active a ON a.cohort_month = s.cohort_month AND a.year_month = m.year_month"""
