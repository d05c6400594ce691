"""DuckDB SQL equivalents of the streaming jobs' output after processing the entire feed."""

from tierwise.plans.clusters_sql import nearest_stored_centre
from tierwise.plans.inputs_sql import (
    LEVELS,
    MERGED,
    PAID,
    PAY_DATE,
    VALIDATION_CHECKS,
    SUBSCRIBERS,
    UPLOADS,
    WITHIN_LIMITS,
    scoring_query,
    scoring_ctes,
)

STREAM_CSV_SCORING = f"WITH {UPLOADS}, {scoring_ctes('uploaded')} FROM result"

STREAM_QUALITY_COUNTS = f"""WITH {UPLOADS}
SELECT file_name, count(parsed) AS n_parsed, count(reason) AS n_malformed,
    count(parsed) FILTER (user_id IS NULL) AS n_missing_user,
    count(parsed) FILTER (last_pay_time IS NULL) AS n_missing_time,
    count(parsed) FILTER (pay_num IS NULL OR pay_num <= 0) AS n_bad_amount,
    count(parsed) FILTER (pay_times IS NULL OR pay_times <= 0) AS n_bad_times,
    n_malformed > 0.03 * (n_parsed + n_malformed) AS alert
FROM (
    SELECT *, true AS parsed FROM uploaded
    UNION ALL BY NAME SELECT file_name, reason FROM checked
    UNION ALL BY NAME SELECT DISTINCT file_name FROM subscriber_csv)
GROUP BY file_name"""

STREAM_LEVEL_COUNTS = f"""WITH {SUBSCRIBERS}, {MERGED}
SELECT customer_value_level, count(user_id) AS users, count(*) FILTER (is_repeat_customer = 1) AS repeat_users,
       coalesce(sum(M), 0) AS total_m
FROM {LEVELS} LEFT JOIN new_result USING (customer_value_level) GROUP BY customer_value_level"""

STREAM_CLUSTER_ASSIGNMENT = f"""WITH {SUBSCRIBERS},
records AS (
    SELECT DISTINCT *, {PAY_DATE} AS pay_date FROM subscriber_updates
    WHERE NOT closed AND {VALIDATION_CHECKS} AND {WITHIN_LIMITS}),
versions AS (FROM ({scoring_query("records", "changed_at::DATE")}) WHERE R >= 0)
SELECT update_id, user_id, R, F, M, cluster_label, cluster_cn_label
FROM ({nearest_stored_centre("versions", "update_id")})"""

STREAM_RFM_FROM_PAYMENTS = f"""WITH {PAID},
totals AS (
    SELECT user_id, count(*) AS pay_times, sum(amount)::DOUBLE AS pay_num, max(paid_at) AS last_paid_at,
           max(day) AS pay_date
    FROM paid WHERE day BETWEEN '2016-06-01' AND '2016-07-31' GROUP BY user_id)
SELECT user_id, pay_times, pay_num, last_paid_at,
       if({WITHIN_LIMITS}, customer_value_level, NULL) AS customer_value_level
FROM ({scoring_query("totals", "DATE '2016-07-31'")})"""

STREAM_DAILY_SPEND_BY_LEVEL = f"""WITH {SUBSCRIBERS}, {PAID},
checked AS (
    SELECT day AS pay_date, coalesce(customer_value_level, 'unknown') AS customer_value_level, amount,
           logged_at > paid_at + INTERVAL 72 HOUR AS late
    FROM paid LEFT JOIN result USING (user_id))
SELECT pay_date, customer_value_level,
    count(*) FILTER (NOT late) AS n_payments, coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS spend,
    count(*) FILTER (late) AS n_late, coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_spend
FROM checked GROUP BY pay_date, customer_value_level"""

STREAM_LAPSE_ALERTS = f"""WITH {PAID}
SELECT user_id, day AS last_pay_date, day + 31 AS alert_date,
       lead(day) OVER (PARTITION BY user_id ORDER BY day) AS returned_on
FROM (SELECT DISTINCT user_id, day FROM paid WHERE day <= '2016-07-31')
QUALIFY alert_date <= '2016-07-31' AND (returned_on IS NULL OR returned_on > alert_date)"""
