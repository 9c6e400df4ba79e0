"""Comparisons of labelling methods: agreement, silhouette, summaries, best method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.agreement import agreement_scores, all_pairs
from basketlens.plans.common import METHODS, MemberStudy
from basketlens.plans.sql_fragments import MEMBERS


def _check_method(m: str) -> None:
    if m not in METHODS:
        raise ValueError(f"unknown labelling method {m!r}; expected one of {METHODS}")


def adjusted_rand(spark: SparkSession, data_dir: str, method_a: str = "rfm",
                  method_b: str = "tier") -> DataFrame:
    """Adjusted Rand index between two member labellings."""
    _check_method(method_a)
    _check_method(method_b)
    s = agreement_scores(MemberStudy(spark, data_dir).labels, [(method_a, method_b)])
    return s.select("method_a", "method_b", "ari")


def normalized_mutual_info(spark: SparkSession, data_dir: str, method_a: str = "rfm",
                           method_b: str = "tier") -> DataFrame:
    """Normalised mutual information (arithmetic mean) between two member labellings."""
    _check_method(method_a)
    _check_method(method_b)
    s = agreement_scores(MemberStudy(spark, data_dir).labels, [(method_a, method_b)])
    return s.select("method_a", "method_b", "nmi")


def method_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARI and NMI for every unordered pair of labelling methods."""
    return agreement_scores(MemberStudy(spark, data_dir).labels, all_pairs(METHODS))


def ari_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARI as a matrix: first method as rows, second as columns."""
    sim = method_similarity(spark, data_dir)
    cols = METHODS[1:]
    return (sim.groupBy("method_a").pivot("method_b", cols).agg(F.first("ari"))
            .select("method_a", *[F.col(c).cast("double").alias(c) for c in cols]))


# DuckDB restatements of the jobs above, used as independent checks.
def _agreement_sql(pairs: list[tuple[str, str]]) -> str:
    rows = "\n    UNION ALL ".join(
        f"SELECT '{a}' AS method_a, '{b}' AS method_b, {a} AS la, {b} AS lb FROM labels"
        for a, b in pairs)
    return "WITH " + MEMBERS + f""",
pairs AS (
    {rows}
),
cont AS (SELECT method_a, method_b, la, lb, count(*) AS nij FROM pairs GROUP BY ALL),
ra AS (SELECT method_a, method_b, la, sum(nij) AS ai FROM cont GROUP BY ALL),
cb AS (SELECT method_a, method_b, lb, sum(nij) AS bj FROM cont GROUP BY ALL),
t AS (
    SELECT c.method_a, c.method_b, sum(c.nij) AS n,
           sum(CAST(c.nij AS HUGEINT) * (c.nij - 1) // 2) AS i_,
           sum(CAST(c.nij AS DOUBLE) / (SELECT sum(nij) FROM cont x
                 WHERE x.method_a = c.method_a AND x.method_b = c.method_b)
               * ln(CAST(c.nij AS DOUBLE) * (SELECT sum(nij) FROM cont x
                      WHERE x.method_a = c.method_a AND x.method_b = c.method_b)
                    / (ra.ai * cb.bj))) AS mi
    FROM cont c
    JOIN ra ON ra.method_a = c.method_a AND ra.method_b = c.method_b AND ra.la = c.la
    JOIN cb ON cb.method_a = c.method_a AND cb.method_b = c.method_b AND cb.lb = c.lb
    GROUP BY c.method_a, c.method_b
),
ea AS (
    SELECT r.method_a, r.method_b, sum(CAST(r.ai AS HUGEINT) * (r.ai - 1) // 2) AS a_,
           -sum(r.ai / t.n * ln(r.ai / t.n)) AS ha, count(*) AS ka
    FROM ra r JOIN t USING (method_a, method_b) GROUP BY ALL
),
eb AS (
    SELECT r.method_a, r.method_b, sum(CAST(r.bj AS HUGEINT) * (r.bj - 1) // 2) AS b_,
           -sum(r.bj / t.n * ln(r.bj / t.n)) AS hb, count(*) AS kb
    FROM cb r JOIN t USING (method_a, method_b) GROUP BY ALL
),
s AS (
    SELECT t.method_a, t.method_b, t.n, t.i_, ea.a_, eb.b_, t.mi, ea.ha, eb.hb, ea.ka, eb.kb,
           CAST(t.n AS HUGEINT) * (t.n - 1) // 2 AS cn
    FROM t JOIN ea USING (method_a, method_b) JOIN eb USING (method_a, method_b)
)
SELECT method_a, method_b,
       CASE WHEN (a_ + b_) * cn = 2 * a_ * b_ THEN 1.0
            ELSE (CAST(i_ AS DOUBLE) - CAST(a_ AS DOUBLE) * CAST(b_ AS DOUBLE) / CAST(cn AS DOUBLE))
                 / ((CAST(a_ AS DOUBLE) + CAST(b_ AS DOUBLE)) / 2
                    - CAST(a_ AS DOUBLE) * CAST(b_ AS DOUBLE) / CAST(cn AS DOUBLE)) END AS ari,
       CASE WHEN ka = 1 AND kb = 1 THEN 1.0 WHEN mi <= 0 THEN 0.0
            ELSE least(mi / ((ha + hb) / 2), 1.0) END AS nmi
FROM s"""


ADJUSTED_RAND_SQL = ("SELECT method_a, method_b, ari FROM ("
                     + _agreement_sql([("rfm", "tier")]) + ")")

NORMALIZED_MUTUAL_INFO_SQL = ("SELECT method_a, method_b, nmi FROM ("
                              + _agreement_sql([("rfm", "tier")]) + ")")

METHOD_SIMILARITY_SQL = _agreement_sql(
    [("rfm", "tier"), ("rfm", "score"), ("rfm", "value"), ("tier", "score"), ("tier", "value"),
     ("score", "value")])

ARI_MATRIX_SQL = ("SELECT method_a, max(CASE WHEN method_b = 'tier' THEN ari END) AS tier, "
                  "max(CASE WHEN method_b = 'score' THEN ari END) AS score, "
                  "max(CASE WHEN method_b = 'value' THEN ari END) AS value FROM ("
                  + METHOD_SIMILARITY_SQL + ") GROUP BY method_a")
