"""DuckDB reference SQL for the cluster queries that do not fit a model."""

from tierwise.plans.inputs_sql import LEVELS, SUBSCRIBERS


def nearest_stored_centre(source: str, key: str) -> str:
    """Build a query that adds scaled RFM features and the nearest stored centre to ``source``.

    Features are min-max scaled using the ranges of the warehouse data.
    """
    scaled_features = ", ".join(
        f"""coalesce(({metric} - (SELECT min({metric}) FROM clean))
                     / nullif((SELECT max({metric}) - min({metric}) FROM clean), 0), 0.5) AS {metric}_norm"""
        for metric in "rfm"
    )
    return f"""
    FROM (SELECT *, unnest({STORED_CENTRES}, recursive := true) FROM (SELECT *, {scaled_features} FROM {source}))
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY (r_norm - x) ** 2 + (f_norm - y) ** 2 + (m_norm - z) ** 2, cluster_label) = 1"""


STORED_CENTRES = """[
    {cluster_label: 0, cluster_cn_label: '高价值客户', x: 0.09, y: 0.31, z: 0.26},
    {cluster_label: 1, cluster_cn_label: '一般价值客户', x: 0.33, y: 0.017, z: 0.002},
    {cluster_label: 2, cluster_cn_label: '核心客户', x: 0.11, y: 0.034, z: 0.006},
    {cluster_label: 3, cluster_cn_label: '潜在流失客户', x: 0.72, y: 0.013, z: 0.001}]"""

ASSIGNED = f"{SUBSCRIBERS}, assigned AS ({nearest_stored_centre('result', 'user_id')})"

SCALE_RFM_FEATURES = f"""WITH {SUBSCRIBERS}
SELECT user_id,
    if(min(R) OVER () = max(R) OVER (), 0, (R - avg(R) OVER ()) / stddev_samp(R) OVER ()) AS r_z,
    if(min(F) OVER () = max(F) OVER (), 0, (F - avg(F) OVER ()) / stddev_samp(F) OVER ()) AS f_z,
    if(min(M) OVER () = max(M) OVER (), 0, (M - avg(M) OVER ()) / stddev_samp(M) OVER ()) AS m_z,
    coalesce((R - min(R) OVER ()) / nullif(max(R) OVER () - min(R) OVER (), 0), 0.5) AS r_norm,
    coalesce((F - min(F) OVER ()) / nullif(max(F) OVER () - min(F) OVER (), 0), 0.5) AS f_norm,
    coalesce((M - min(M) OVER ()) / nullif(max(M) OVER () - min(M) OVER (), 0), 0.5) AS m_norm
FROM clean WHERE R IS NOT NULL"""

ASSIGN_STORED_CENTRES = f"""WITH {ASSIGNED}
SELECT user_id, gender, age, R, F, M, cluster_label, cluster_cn_label, R_score, F_score, M_score, rfm_total_score,
       customer_value_level, is_repeat_customer
FROM assigned"""

CLUSTER_SHARES = f"""WITH {ASSIGNED}
SELECT cluster_cn_label, count(*) AS users, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM assigned GROUP BY cluster_cn_label"""

CLUSTER_SILHOUETTE = f"""WITH {ASSIGNED},
sums AS (
    SELECT cluster_label AS other, count(*) AS n, sum(r_norm) AS r_sum, sum(f_norm) AS f_sum, sum(m_norm) AS m_sum,
           sum(r_norm ** 2 + f_norm ** 2 + m_norm ** 2) AS squares
    FROM assigned GROUP BY cluster_label),
distances AS (
    SELECT *, n * (r_norm ** 2 + f_norm ** 2 + m_norm ** 2) + squares
              - 2 * (r_norm * r_sum + f_norm * f_sum + m_norm * m_sum) AS total
    FROM (SELECT *, unnest((SELECT list(sums) FROM sums), recursive := true) FROM assigned)),
means AS (
    SELECT cluster_label, min(total / nullif(n - 1, 0)) FILTER (other = cluster_label) AS a,
           min(total / n) FILTER (other <> cluster_label) AS b
    FROM distances GROUP BY user_id, cluster_label),
silhouettes AS (SELECT cluster_label, if(a IS NULL, 0 * b, (b - a) / greatest(a, b)) AS s FROM means)
SELECT cluster_label, count(*) AS users, avg(s) AS avg_silhouette,
       (SELECT avg(s) FROM silhouettes) AS overall_silhouette
FROM silhouettes GROUP BY cluster_label"""

LEVEL_CLUSTER_CROSSTAB = f"""WITH {ASSIGNED},
pairs AS (
    SELECT customer_value_level, cluster_label, cluster_cn_label, count(user_id) AS users
    FROM (SELECT *, unnest({STORED_CENTRES}, recursive := true) FROM {LEVELS})
    LEFT JOIN assigned USING (customer_value_level, cluster_label, cluster_cn_label) GROUP BY ALL)
SELECT *, 100 * users / nullif(sum(users) OVER (PARTITION BY customer_value_level), 0) AS pct_of_level,
          100 * users / nullif(sum(users) OVER (PARTITION BY cluster_label), 0) AS pct_of_cluster
FROM pairs"""
