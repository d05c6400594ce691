"""DuckDB SQL equivalents of the data quality queries."""

from tierwise.plans.inputs_sql import (
    PAID,
    PAY_DATE,
    DEDUP_ORDER,
    VALIDATION_CHECKS,
    SUBSCRIBERS,
    UPLOADS,
    WITHIN_LIMITS,
    scoring_ctes,
)

QUALITY_REPORT = f"""WITH {SUBSCRIBERS},
counts AS (
    SELECT count(*) AS n_raw,
        count(*) FILTER (user_id IS NULL OR user_id = '') AS n_missing_user,
        count(*) FILTER (last_pay_time IS NULL) AS n_missing_time,
        count(*) FILTER (pay_num IS NULL OR pay_num <= 0) AS n_bad_amount,
        count(*) FILTER (pay_times IS NULL OR pay_times <= 0) AS n_bad_times,
        (SELECT count(*) FROM clean) AS n_clean,
        (SELECT count(*) FROM clean WHERE pay_times >= 2) AS n_repeat
    FROM subscribers)
SELECT * EXCLUDE (n_repeat), n_raw - n_clean AS n_removed, 100 * n_clean / nullif(n_raw, 0) AS valid_pct, n_repeat,
       100 * n_repeat / nullif(n_clean, 0) AS repeat_pct, (SELECT count(*) FROM result) AS n_exported
FROM counts"""

PARSE_PAY_DATES = f"""
SELECT last_pay_time, {PAY_DATE} AS pay_date, count(*) AS n_rows
FROM subscribers WHERE last_pay_time IS NOT NULL GROUP BY last_pay_time"""

REJECTION_BREAKDOWN = f"""WITH
tested AS (SELECT *, {PAY_DATE} AS pay_date, ({VALIDATION_CHECKS}) IS TRUE AS is_valid FROM subscribers),
checked AS (
    SELECT 1 AS found, CASE
        WHEN coalesce(user_id, '') = '' THEN 'missing_user'
        WHEN coalesce(gender, 0) NOT IN (1, 2) THEN 'bad_gender'
        WHEN coalesce(age, 0) NOT BETWEEN 15 AND 80 THEN 'bad_age'
        WHEN last_pay_time IS NULL THEN 'missing_time'
        WHEN coalesce(pay_num, 0) <= 0 THEN 'bad_amount'
        WHEN coalesce(pay_times, 0) <= 0 THEN 'bad_times'
        WHEN row_number() OVER (PARTITION BY user_id, is_valid ORDER BY {DEDUP_ORDER}) > 1 THEN 'duplicate'
        WHEN pay_num >= 100000 THEN 'amount_outlier'
        WHEN pay_times >= 100 THEN 'times_outlier'
        WHEN pay_date IS NULL THEN 'undated'
        WHEN pay_date > DATE '2016-07-20' THEN 'future_payment'
        ELSE 'kept' END AS outcome
    FROM tested)
SELECT outcome, count(found) AS n_rows, 100 * count(found) / nullif(sum(count(found)) OVER (), 0) AS pct
FROM (SELECT unnest(['missing_user', 'bad_gender', 'bad_age', 'missing_time', 'bad_amount', 'bad_times', 'duplicate',
                     'amount_outlier', 'times_outlier', 'undated', 'future_payment', 'kept']) AS outcome)
LEFT JOIN checked USING (outcome) GROUP BY outcome"""

DUPLICATE_CUSTOMER_AUDIT = f"""WITH {SUBSCRIBERS}
SELECT user_id, count(*) AS n_rows,
    count(DISTINCT (gender, age, last_pay_time, pay_num, pay_times)) AS n_versions,
    count(*) FILTER (NOT ({WITHIN_LIMITS})) AS n_outliers,
    (count(DISTINCT customer_value_level) FILTER ({WITHIN_LIMITS}))::INT AS n_levels,
    bool_or({WITHIN_LIMITS}) AND user_id NOT IN (SELECT user_id FROM clean) AS lost
FROM valid GROUP BY user_id HAVING count(*) > 1"""

OUTLIER_LIMIT_SWEEP = f"""WITH {SUBSCRIBERS},
limits AS (
    SELECT *, unnest([30, 50, 100, 200]) AS times_limit
    FROM (SELECT unnest([10000, 50000, 100000, 500000]) AS amount_limit))
SELECT amount_limit, times_limit, count(user_id) AS users,
       count(*) FILTER (customer_value_level = '高价值客户') AS high_value_users, avg(M) AS avg_m
FROM limits LEFT JOIN latest ON pay_num < amount_limit AND pay_times < times_limit AND R >= 0 GROUP BY ALL"""

RECONCILE_TOTALS_WITH_PAYMENTS = f"""WITH {SUBSCRIBERS}, {PAID},
recorded AS (SELECT user_id, pay_times AS record_times, pay_num AS record_amount FROM clean WHERE R BETWEEN 0 AND 49),
booked AS (
    SELECT user_id, count(*) AS ledger_times, sum(amount)::DOUBLE AS ledger_amount
    FROM paid WHERE day BETWEEN '2016-06-01' AND '2016-07-20' GROUP BY user_id)
SELECT *, CASE WHEN ledger_times IS NULL THEN 'only_record' WHEN record_times IS NULL THEN 'only_ledger'
               WHEN record_times = ledger_times AND abs(record_amount - ledger_amount) < 0.005 THEN 'match'
               ELSE 'differs' END AS status
FROM recorded FULL JOIN booked USING (user_id)"""

LEDGER_QUALITY_BY_DAY = """
SELECT logged_at::DATE AS logged_on, count(*) AS n_rows, count(*) - count(DISTINCT payment_id) AS n_copies,
    count(DISTINCT payment_id) FILTER (user_id IS NULL OR user_id = '') AS n_missing_user,
    count(DISTINCT payment_id) FILTER (user_id <> '' AND paid_at IS NULL) AS n_missing_time,
    count(DISTINCT payment_id) FILTER (placed AND amount < 0) AS n_refunds,
    count(DISTINCT payment_id) FILTER (placed AND (amount IS NULL OR amount = 0)) AS n_missing_amount,
    count(DISTINCT payment_id) FILTER (placed AND amount > 0) AS n_counted,
    count(DISTINCT payment_id) FILTER (placed AND amount > 0 AND logged_at > paid_at + INTERVAL 72 HOUR) AS n_late
FROM (SELECT *, user_id <> '' AND paid_at IS NOT NULL AS placed FROM payments) GROUP BY logged_on"""

SCORE_DRIFT = f"""WITH {SUBSCRIBERS}, {UPLOADS}, {scoring_ctes("uploaded", "new_")},
given AS (
    SELECT is_new, unnest(['R_score', 'F_score', 'M_score']) AS score_name, unnest([R_score, F_score, M_score]) AS score
    FROM (SELECT *, false AS is_new FROM result UNION ALL SELECT *, true FROM new_result)),
counts AS (
    SELECT score_name, score, count(*) FILTER (NOT is_new) AS base_users, count(*) FILTER (is_new) AS new_users
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS score
          FROM (SELECT unnest(['R_score', 'F_score', 'M_score']) AS score_name))
    LEFT JOIN given USING (score_name, score) GROUP BY ALL),
shares AS (
    SELECT *, (base_users + 1) / ((SELECT count(*) FROM result) + 5) AS p,
              (new_users + 1) / ((SELECT count(*) FROM new_result) + 5) AS q
    FROM counts)
SELECT * EXCLUDE (p, q), sum((q - p) * ln(q / p)) OVER (PARTITION BY score_name) AS psi FROM shares"""
