"""DuckDB SQL equivalents of the batch job results that do not depend on model fitting."""

from tierwise.plans.clusters_sql import ASSIGN_STORED_CENTRES
from tierwise.plans.inputs_sql import (
    PAID,
    SUBSCRIBERS,
    UPLOADS,
    WITHIN_LIMITS,
    scoring_query,
    scoring_ctes,
)
from tierwise.plans.reports_sql import (
    AGE_HISTOGRAM,
    GENDER_DISTRIBUTION,
    KPI_REPORT,
    LEVEL_DISTRIBUTION,
    LEVEL_RADAR,
    REPEAT_DISTRIBUTION,
)

SEGMENT_REPORT_JOB = f"""
SELECT 'kpi' AS section, 'all' AS label,
    unnest(['total_users', 'avg_age', 'male_pct', 'female_pct', 'repeat_pct', 'avg_m', 'high_value_avg_m']) AS metric,
    unnest([total_users, avg_age, male_pct, female_pct, repeat_pct, avg_m, high_value_avg_m]) AS value
FROM ({KPI_REPORT})
UNION ALL SELECT 'level', customer_value_level, unnest(['users', 'pct', 'avg_m']), unnest([users, pct, avg_m])
FROM ({LEVEL_DISTRIBUTION})
UNION ALL SELECT 'cluster_name', cluster_cn_label, 'users', count(*) FROM ({ASSIGN_STORED_CENTRES}) GROUP BY ALL
UNION ALL SELECT 'cluster_id', '聚类_' || cluster_label, 'users', count(*) FROM ({ASSIGN_STORED_CENTRES}) GROUP BY ALL
UNION ALL SELECT 'gender', gender_label, 'users', users FROM ({GENDER_DISTRIBUTION})
UNION ALL SELECT 'repeat', repeat_label, unnest(['users', 'pct']), unnest([users, pct]) FROM ({REPEAT_DISTRIBUTION})
UNION ALL SELECT 'age', bin::VARCHAR, 'users', users FROM ({AGE_HISTOGRAM})
UNION ALL SELECT 'radar', customer_value_level, unnest(['avg_m_norm', 'repeat_pct_norm', 'avg_age_norm']),
    unnest([avg_m_norm, repeat_pct_norm, avg_age_norm])
FROM ({LEVEL_RADAR})"""

RESUMABLE_FULL_RUN = f"""WITH {UPLOADS}, {scoring_ctes("uploaded")}
SELECT 'lines' AS stage, count(*) AS n_rows FROM checked
UNION ALL SELECT 'loaded', count(*) FROM uploaded
UNION ALL SELECT 'valid', count(*) FROM valid
UNION ALL SELECT 'unique', count(*) FROM latest
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'clustered', count(R) FROM clean
UNION ALL SELECT 'exported', count(*) FROM result
UNION ALL SELECT 'reported', count(*) FROM result"""

_QUARTER_TOTALS = f"""(
    SELECT user_id, count(*) AS pay_times, sum(amount)::DOUBLE AS pay_num, max(day) AS pay_date,
        coalesce(sum(amount) FILTER (day >= '2016-06-01'), 0) AS recent,
        coalesce(sum(amount) FILTER (day BETWEEN '2016-05-02' AND '2016-05-31'), 0) AS earlier
    FROM paid WHERE day BETWEEN '2016-04-01' AND '2016-06-30' GROUP BY user_id HAVING {WITHIN_LIMITS})"""

PERIOD_REVIEW_JOB = f"""WITH {SUBSCRIBERS}, {PAID},
quarter AS ({scoring_query(_QUARTER_TOTALS, "DATE '2016-06-30'", "DATE '2016-04-01'")})
SELECT user_id, gender, age, R, F, M, customer_value_level,
    CASE WHEN R > 60 OR (R > 30 AND F < 2) THEN 'high' WHEN R > 15 THEN 'medium' ELSE 'low' END AS churn_risk,
    recent::DOUBLE AS recent_spend, earlier::DOUBLE AS prior_spend,
    CASE WHEN customer_value_level = '高价值客户' AND recent >= earlier THEN 'golden'
         WHEN 2 * recent < earlier THEN 'declining' ELSE 'stable' END AS value_trend
FROM quarter JOIN (SELECT user_id, gender, age FROM clean) USING (user_id)"""
