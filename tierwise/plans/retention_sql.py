"""DuckDB SQL equivalents of the rule-based churn and trend queries."""

from tierwise.plans.clusters_sql import ASSIGNED, STORED_CENTRES
from tierwise.plans.inputs_sql import PAID, SUBSCRIBERS


def _backtest_query(
    ctes: str, customers: str, group_col: str, group_values: str
) -> str:
    return f"""WITH {ctes},
outcomes AS (
    FROM retention_labels WHERE churned IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY checked_on DESC, churned DESC) = 1),
counts AS (
    SELECT {group_col}, count(user_id) AS users, count(churned) AS labelled, count(*) FILTER (churned = 1) AS churners
    FROM (SELECT unnest({group_values}) AS {group_col})
    LEFT JOIN {customers} USING ({group_col}) LEFT JOIN outcomes USING (user_id) GROUP BY {group_col})
SELECT *, 100 * churners / nullif(labelled, 0) AS churn_pct,
          100 * churners / nullif(sum(churners) OVER (), 0) AS caught_pct
FROM counts"""


_RATED = f"""{SUBSCRIBERS},
rated AS (
    SELECT *, CASE WHEN R > 60 OR (R > 30 AND F < 2) THEN 'high' WHEN R > 15 THEN 'medium' ELSE 'low' END AS churn_risk
    FROM result)"""

_TRENDS = f"""{_RATED}, {PAID},
trends AS (
    SELECT user_id, customer_value_level, churn_risk, M,
        coalesce(sum(amount) FILTER (day BETWEEN '2016-06-21' AND '2016-07-20'), 0) AS recent,
        coalesce(sum(amount) FILTER (day BETWEEN '2016-05-22' AND '2016-06-20'), 0) AS earlier,
        CASE WHEN customer_value_level = '高价值客户' AND recent >= earlier THEN 'golden'
             WHEN 2 * recent < earlier THEN 'declining' ELSE 'stable' END AS value_trend
    FROM rated LEFT JOIN paid USING (user_id) GROUP BY user_id, customer_value_level, churn_risk, M)"""

CHURN_RISK_JOB = f"WITH {_RATED} SELECT user_id, customer_value_level, R, F, M, churn_risk FROM rated"

CHURN_PROFILE = f"""WITH {_RATED}
SELECT churn_risk, count(*) AS users, avg(age) AS avg_age, avg(R) AS avg_r, avg(F) AS avg_f, avg(M) AS avg_m,
       100 * avg(is_repeat_customer) AS repeat_pct,
       count(*) FILTER (customer_value_level = '高价值客户') AS high_value_users
FROM rated GROUP BY churn_risk"""

CHURN_RULE_BACKTEST = _backtest_query(
    _RATED, "rated", "churn_risk", "['high', 'medium', 'low']"
)

CLUSTER_CHURN_BACKTEST = _backtest_query(
    ASSIGNED,
    "assigned",
    "cluster_cn_label",
    f"[centre.cluster_cn_label FOR centre IN {STORED_CENTRES}]",
)

VALUE_TREND_JOB = f"""WITH {_TRENDS}
SELECT user_id, customer_value_level, recent::DOUBLE AS recent_spend, earlier::DOUBLE AS prior_spend, value_trend
FROM trends"""

WIN_BACK_LIST = f"""WITH {_TRENDS}
SELECT user_id, customer_value_level, churn_risk, value_trend, greatest(earlier - recent, 0)::DOUBLE AS lost_spend,
       row_number() OVER (ORDER BY lost_spend DESC, M DESC, user_id) AS priority
FROM trends
WHERE customer_value_level IN ('高价值客户', '中价值客户') AND (churn_risk <> 'low' OR value_trend = 'declining')"""
