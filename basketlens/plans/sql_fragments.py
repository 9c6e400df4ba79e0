"""DuckDB SQL building blocks that restate the job definitions directly.

The queries built from these fragments are independent checks of the Spark
jobs: they join every purchase line to every catalogue listing literally,
rank values with ``quantile_cont`` and so on, sharing no code with the jobs.
Tables are expected as views named after the input tables.
"""

# Accepted purchase date shapes after trimming, as in the Spark parser.
ISO_DATE_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-5][0-9])?"

TRIMMED = "trim(purchase_date, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

PURCHASE_TIME = (
    f"CASE WHEN NOT regexp_full_match({TRIMMED}, '{ISO_DATE_REGEX}') THEN NULL "
    f"WHEN length({TRIMMED}) > 10 "
    f"THEN try_strptime({TRIMMED}, '%Y-%m-%d %H:%M:%S') "
    f"ELSE try_strptime({TRIMMED}, '%Y-%m-%d') END")

LINES = f"""
lines AS (
    SELECT line_id,
           arg_min_null(member_number, loaded_at) AS member_number,
           arg_min_null(purchase_date, loaded_at) AS purchase_date,
           arg_min_null(product_id, loaded_at) AS product_id,
           arg_min_null(items, loaded_at) AS items,
           min(loaded_at) AS loaded_at
    FROM purchase_lines GROUP BY line_id
),
parsed AS (
    SELECT *, {PURCHASE_TIME} AS purchased_at FROM lines
)"""


def features_cte(catalogue: str = "products") -> str:
    """CTEs ending in ``features`` (customer features against ``catalogue``)."""
    return LINES + f""",
joined AS (
    SELECT l.line_id, l.member_number, l.purchased_at, l.product_id, l.items,
           c.price, c.category
    FROM parsed l LEFT JOIN {catalogue} c ON l.product_id = c.product_id
),
anchor AS (SELECT max(purchased_at) AS a FROM parsed),
features AS (
    SELECT member_number,
           CAST(floor((epoch_us((SELECT a FROM anchor)) - epoch_us(max(purchased_at)))
                      / 86400000000.0) AS BIGINT) AS recency,
           count(product_id) AS frequency,
           CAST(coalesce(sum(items * price), 0) AS DECIMAL(38,2)) AS monetary,
           count(DISTINCT category) AS category_diversity
    FROM joined WHERE member_number IS NOT NULL GROUP BY member_number
)"""


def bins(value: str, edges: str) -> str:
    return (f"(CAST({value} > {edges}[1] AS INTEGER) + CAST({value} > {edges}[2] AS INTEGER)"
            f" + CAST({value} > {edges}[3] AS INTEGER))")


MEMBERS = features_cte() + f""",
imputed AS (
    SELECT member_number,
           coalesce(recency, (SELECT max(recency) FROM features)) AS recency,
           frequency, monetary, category_diversity
    FROM features
),
edges AS (
    SELECT quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS re,
           quantile_cont(CAST(frequency AS DOUBLE), [0.25, 0.5, 0.75]) AS fe,
           quantile_cont(CAST(monetary AS DOUBLE), [0.25, 0.5, 0.75]) AS me
    FROM imputed
),
scores AS (
    SELECT member_number,
           CAST(4 - {bins('CAST(recency AS DOUBLE)', 're')} AS INTEGER) AS r_score,
           CAST(1 + {bins('CAST(frequency AS DOUBLE)', 'fe')} AS INTEGER) AS f_score,
           CAST(1 + {bins('CAST(monetary AS DOUBLE)', 'me')} AS INTEGER) AS m_score
    FROM imputed, edges
),
summed AS (SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score FROM scores),
score_edges AS (
    SELECT quantile_cont(CAST(rfm_score AS DOUBLE), [0.25, 0.5, 0.75]) AS se FROM summed
),
members AS (
    SELECT f.member_number, f.recency, f.frequency, f.monetary, f.category_diversity,
           s.r_score, s.f_score, s.m_score, s.rfm_score,
           CAST({bins('CAST(s.rfm_score AS DOUBLE)', 'se')} AS INTEGER) AS rfm_cluster,
           CASE WHEN s.rfm_score >= 10 THEN 'VIP'
                WHEN s.rfm_score >= 7 THEN 'Loyal Customers'
                WHEN s.rfm_score >= 4 THEN 'Ordinary Buyers'
                ELSE 'Lost Customers' END AS segment,
           CASE WHEN s.r_score >= 3 AND s.f_score >= 3 AND s.m_score = 4 THEN 'VIP'
                WHEN s.f_score >= 3 AND s.r_score >= 2 AND s.m_score >= 2 THEN 'Loyal Customers'
                WHEN s.r_score = 2 AND s.f_score <= 1 AND s.m_score <= 1 THEN 'At Risk/Lost'
                ELSE 'New/Regular Customers' END AS score_segment,
           CASE WHEN f.recency <= 45.0 AND f.frequency >= 10.0
                     AND CAST(f.monetary AS DOUBLE) >= 3000.0 THEN 'VIP'
                WHEN f.recency <= 90.0 AND f.frequency >= 5.0 THEN 'Loyal Customers'
                WHEN f.recency > 270.0 AND f.frequency <= 5.0
                     AND CAST(f.monetary AS DOUBLE) <= 1000.0 THEN 'At Risk/Lost'
                ELSE 'New/Regular Customers' END AS value_segment
    FROM features f JOIN summed s USING (member_number), score_edges
),
labels AS (
    SELECT member_number, CAST(rfm_cluster AS VARCHAR) AS rfm, segment AS tier,
           score_segment AS score, value_segment AS value, rfm_score, segment AS rfm_segment
    FROM members
),
long_labels AS (
    SELECT member_number, 'rfm' AS method, rfm AS label FROM labels
    UNION ALL SELECT member_number, 'tier', tier FROM labels
    UNION ALL SELECT member_number, 'score', score FROM labels
    UNION ALL SELECT member_number, 'value', value FROM labels
)"""
