"""DuckDB reference SQL for the ledger queries with exact results."""

from tierwise.plans.clusters_sql import nearest_stored_centre
from tierwise.plans.inputs_sql import LEVELS, PAID, SUBSCRIBERS, ledger_history

_MONTHLY_HISTORY = ledger_history(
    "['2016-04-20', '2016-05-20', '2016-06-20', '2016-07-20']"
)
_WEEKLY_HISTORY = ledger_history(
    "generate_series(DATE '2016-04-20', DATE '2016-07-20', INTERVAL 7 DAY)"
)

RFM_FROM_PAYMENTS = f"""WITH {PAID}, {_MONTHLY_HISTORY}
SELECT user_id, R, F, M, R_score, F_score, M_score, rfm_total_score, customer_value_level, is_repeat_customer
FROM history WHERE end_date = '2016-07-20'"""

RFM_BACKFILL = f"""WITH {PAID}, {_MONTHLY_HISTORY}
SELECT end_date, user_id, R, F, M, rfm_total_score, customer_value_level FROM history"""

LEVEL_MIGRATION = f"""WITH {PAID}, {_MONTHLY_HISTORY},
moves AS (
    SELECT coalesce(a.customer_value_level, 'none') AS from_level, coalesce(b.customer_value_level, 'none') AS to_level,
           coalesce(b.M, 0)::DECIMAL(18, 2) - coalesce(a.M, 0)::DECIMAL(18, 2) AS change
    FROM (FROM history WHERE end_date = '2016-06-20') AS a
    FULL JOIN (FROM history WHERE end_date = '2016-07-20') AS b USING (user_id))
SELECT from_level, to_level, count(*) AS users, 100 * count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS pct,
       sum(change)::DOUBLE AS m_change
FROM moves GROUP BY from_level, to_level"""

CLUSTER_MIGRATION = f"""WITH {SUBSCRIBERS}, {PAID}, {ledger_history("['2016-06-20', '2016-07-20']")},
silent AS (
    SELECT end_date, user_id, max(day) AS last_day
    FROM (SELECT unnest(['2016-06-20', '2016-07-20'])::DATE AS end_date) JOIN paid ON day <= end_date
    GROUP BY ALL HAVING last_day < end_date - 49),
metrics AS (
    SELECT end_date, user_id, R, F, M FROM history
    UNION ALL
    SELECT end_date, user_id, end_date - last_day, count(*), sum(amount)::DOUBLE FROM silent JOIN paid USING (user_id)
    WHERE last_day - day BETWEEN 0 AND 29 GROUP BY ALL HAVING count(*) < 100 AND sum(amount) < 100000),
labelled AS ({nearest_stored_centre("metrics", "end_date, user_id")}),
moves AS (
    SELECT coalesce(a.cluster_cn_label, 'none') AS from_cluster, coalesce(b.cluster_cn_label, 'none') AS to_cluster,
           coalesce(b.M, 0)::DECIMAL(18, 2) - coalesce(a.M, 0)::DECIMAL(18, 2) AS change
    FROM (FROM labelled WHERE end_date = '2016-06-20') AS a
    FULL JOIN (FROM labelled WHERE end_date = '2016-07-20') AS b USING (user_id))
SELECT from_cluster, to_cluster, count(*) AS users,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_cluster) AS pct, sum(change)::DOUBLE AS m_change
FROM moves GROUP BY from_cluster, to_cluster"""

LEVEL_HISTORY = f"""WITH {PAID}, {_WEEKLY_HISTORY},
marked AS (
    SELECT *, (lag(end_date) OVER weeks = end_date - 7
               AND lag(customer_value_level) OVER weeks = customer_value_level) IS NOT TRUE AS starts
    FROM history WINDOW weeks AS (PARTITION BY user_id ORDER BY end_date))
SELECT user_id, min(end_date) AS first_date, max(end_date) AS last_date, customer_value_level, count(*)::INT AS weeks,
       max(end_date) = '2016-07-20' AS is_current
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY end_date) AS spell FROM marked)
GROUP BY user_id, spell, customer_value_level"""

LEVEL_FORECAST = f"""WITH RECURSIVE {PAID}, {_MONTHLY_HISTORY},
states AS (
    SELECT user_id, end_date, coalesce(customer_value_level, 'none') AS state
    FROM (SELECT user_id, unnest(['2016-04-20', '2016-05-20', '2016-06-20', '2016-07-20'])::DATE AS end_date
          FROM (SELECT DISTINCT user_id FROM history))
    LEFT JOIN history USING (user_id, end_date)),
moves AS (SELECT state, lead(state) OVER (PARTITION BY user_id ORDER BY end_date) AS target FROM states),
all_states AS (SELECT customer_value_level AS state FROM {LEVELS} UNION ALL SELECT 'none'),
chances AS (
    SELECT state, target,
        coalesce(count(seen) / nullif(sum(count(seen)) OVER (PARTITION BY state), 0), (state = target)::INT) AS chance
    FROM (SELECT state, unnest((SELECT list(state) FROM all_states)) AS target FROM all_states)
    LEFT JOIN (SELECT *, 1 AS seen FROM moves) USING (state, target) GROUP BY state, target),
forecast AS (
    SELECT 0 AS months_ahead, state, count(user_id)::DOUBLE AS expected_users
    FROM all_states LEFT JOIN (FROM states WHERE end_date = '2016-07-20') USING (state) GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_users * chance)
    FROM forecast JOIN chances USING (state) WHERE months_ahead < 6 GROUP BY months_ahead, target)
FROM forecast"""

COHORT_RETENTION = f"""WITH {PAID},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT user_id, date_trunc('month', min(day))::DATE AS cohort_month FROM paid GROUP BY user_id))
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since, count(DISTINCT user_id) AS payers,
       cohort_size, 100 * payers / cohort_size AS retention_pct, sum(amount)::DOUBLE AS spend
FROM paid JOIN cohorts USING (user_id) GROUP BY cohort_month, months_since, cohort_size"""

CHANNEL_MIX_BY_LEVEL = f"""WITH {SUBSCRIBERS}, {PAID},
mix AS (
    SELECT customer_value_level, coalesce(lower(channel), 'unknown') AS channel, count(DISTINCT user_id) AS payers,
           count(*) AS n_payments, sum(amount)::DOUBLE AS spend
    FROM paid JOIN result USING (user_id) WHERE day BETWEEN '2016-06-01' AND '2016-07-20' GROUP BY ALL)
SELECT *, 100 * spend / sum(spend) OVER (PARTITION BY customer_value_level) AS spend_pct FROM mix"""

PAYMENT_RHYTHM = f"""WITH {PAID},
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT user_id, day FROM paid WHERE day <= '2016-07-20'))
SELECT user_id, count(*)::INT AS pay_days, median(gap)::DOUBLE AS median_gap, max(gap)::INT AS max_gap,
       (DATE '2016-07-20' - max(day))::INT AS days_since, days_since > 2 * median_gap AS overdue
FROM gaps GROUP BY user_id"""
