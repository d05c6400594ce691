"""DuckDB reference SQL for the campaign queries with exact results."""

from tierwise.plans.inputs_sql import PAID

PARTICIPANTS = f"""{PAID},
enrolled AS (
    FROM campaign_contacts WHERE user_id <> '' AND action <> '' AND contacted_on IS NOT NULL AND is_control IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY contacted_on, contact_id) = 1),
participants AS (
    SELECT enrolled.*, coalesce(sum(amount), 0)::DOUBLE AS spend
    FROM enrolled LEFT JOIN paid ON enrolled.user_id = paid.user_id AND day - contacted_on BETWEEN 1 AND 30
    GROUP BY ALL HAVING count(amount) < 100 AND spend < 100000)"""

CAMPAIGN_UPLIFT = f"""WITH {PARTICIPANTS},
measured AS (
    SELECT action, is_control, 'spend' AS metric, spend AS value FROM participants
    UNION ALL
    SELECT action, is_control, 'churn', (
        SELECT churned FROM retention_labels AS checks
        WHERE checks.user_id = participants.user_id AND churned IN (0, 1) AND checked_on > contacted_on
        ORDER BY checked_on DESC, churned DESC LIMIT 1)
    FROM participants)
SELECT action, metric,
    count(value) FILTER (NOT is_control) AS n_treated, count(value) FILTER (is_control) AS n_control,
    avg(value) FILTER (NOT is_control) AS mean_treated, avg(value) FILTER (is_control) AS mean_control,
    mean_treated - mean_control AS uplift,
    sqrt(var_samp(value) FILTER (NOT is_control) / n_treated + var_samp(value) FILTER (is_control) / n_control)
        AS std_error
FROM measured GROUP BY action, metric"""

CAMPAIGN_BALANCE = f"""WITH {PARTICIPANTS},
habits AS (
    SELECT participants.user_id, action, is_control, count(amount)::DOUBLE AS past_times,
        (count(amount) FILTER (contacted_on - day <= 30))::DOUBLE AS recent_times,
        coalesce(avg(amount), 0)::DOUBLE AS usual_amount, coalesce(min(contacted_on - day), 0)::DOUBLE AS days_silent,
        coalesce(max(contacted_on - day), 0)::DOUBLE AS days_known
    FROM participants LEFT JOIN paid ON participants.user_id = paid.user_id AND day < contacted_on GROUP BY ALL)
SELECT action, metric,
    count(value) FILTER (NOT is_control) AS n_treated, count(value) FILTER (is_control) AS n_control,
    avg(value) FILTER (NOT is_control) AS mean_treated, avg(value) FILTER (is_control) AS mean_control,
    (mean_treated - mean_control)
        / nullif(sqrt((var_samp(value) FILTER (NOT is_control) + var_samp(value) FILTER (is_control)) / 2), 0)
        AS std_difference,
    abs(std_difference) <= 0.1 AS balanced
FROM habits UNPIVOT (value FOR metric IN (past_times, recent_times, usual_amount, days_silent, days_known))
GROUP BY action, metric"""
