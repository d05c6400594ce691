"""Common table expressions (CTEs) shared by the DuckDB reference queries."""


def scoring_ctes(source: str, prefix: str = "", end_date: str = "2016-07-20") -> str:
    """Build the scored ``valid``, ``latest``, ``clean`` and ``result`` CTEs from the raw records in ``source``."""
    valid_sql = (
        f"(SELECT *, {PAY_DATE} AS pay_date FROM {source} WHERE {VALIDATION_CHECKS})"
    )
    return f"""
{prefix}valid AS ({scoring_query(valid_sql, f"DATE '{end_date}'")}),
{prefix}latest AS (
    FROM {prefix}valid QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {DEDUP_ORDER}) = 1),
{prefix}clean AS (FROM {prefix}latest WHERE {WITHIN_LIMITS}),
{prefix}result AS (
    SELECT user_id, gender, age, R, F, M, R_score, F_score, M_score, rfm_total_score, customer_value_level,
           is_repeat_customer
    FROM {prefix}clean WHERE R >= 0)"""


def scoring_query(
    source: str,
    end_date: str = "DATE '2016-07-20'",
    start_date: str = "DATE '2016-06-01'",
) -> str:
    """Build a query that adds RFM metrics and scores to ``source``, which needs pay_date, pay_times and pay_num."""
    return f"""
    SELECT *,
        ({end_date} - pay_date)::INT AS R,
        (pay_date - {start_date} + 1)::INT AS consume_days,
        CASE WHEN consume_days <= 30 THEN 1 ELSE ceil(consume_days / 30)::BIGINT END AS consume_months,
        round(TRY_CAST((pay_times / consume_months)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE AS F,
        round(TRY_CAST((pay_num / consume_months)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE AS M,
        (pay_times >= 2)::INT AS is_repeat_customer,
        CASE WHEN R <= 7 THEN 5 WHEN R <= 15 THEN 4 WHEN R <= 30 THEN 3 WHEN R <= 60 THEN 2 ELSE 1 END AS R_score,
        CASE WHEN F >= 5 THEN 5 WHEN F >= 3 THEN 4 WHEN F >= 2 THEN 3 WHEN F >= 1 THEN 2 ELSE 1 END AS F_score,
        CASE WHEN M >= 1000 THEN 5 WHEN M >= 500 THEN 4 WHEN M >= 200 THEN 3 WHEN M >= 50 THEN 2 ELSE 1 END AS M_score,
        R_score + F_score + M_score AS rfm_total_score,
        CASE WHEN rfm_total_score >= 12 THEN '高价值客户' WHEN rfm_total_score >= 9 THEN '中价值客户'
             WHEN rfm_total_score >= 6 THEN '一般价值客户' ELSE '低价值客户' END AS customer_value_level
    FROM {source}"""


def ledger_history(end_dates: str) -> str:
    """Build the ``history`` CTE, which scores the ledger over the 50-day window ending on each of ``end_dates``."""
    totals_sql = f"""(
        SELECT end_date, user_id, count(*) AS pay_times, sum(amount)::DOUBLE AS pay_num, max(day) AS pay_date
        FROM (SELECT unnest({end_dates})::DATE AS end_date) JOIN paid ON day BETWEEN end_date - 49 AND end_date
        GROUP BY ALL HAVING {WITHIN_LIMITS})"""
    return f"history AS ({scoring_query(totals_sql, 'end_date', '(end_date - 49)')})"


PAY_DATE = """CASE WHEN last_pay_time NOT LIKE '0000%' AND regexp_full_match(
        last_pay_time, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?')
    THEN try_strptime(split_part(last_pay_time, ' ', 1), '%Y/%m/%d')::DATE END"""

VALIDATION_CHECKS = """user_id <> '' AND gender IN (1, 2) AND age BETWEEN 15 AND 80 AND last_pay_time IS NOT NULL
    AND pay_num > 0 AND pay_times > 0"""

WITHIN_LIMITS = "pay_num < 100000 AND pay_times < 100"

DEDUP_ORDER = (
    "pay_date DESC NULLS LAST, pay_times DESC, pay_num DESC, age, gender, last_pay_time"
)

LEVELS = "(SELECT unnest(['高价值客户', '中价值客户', '一般价值客户', '低价值客户']) AS customer_value_level)"

SUBSCRIBERS = scoring_ctes("subscribers")

PAID = """
paid AS (
    SELECT DISTINCT payment_id, user_id, paid_at, paid_at::DATE AS day, amount, channel, logged_at
    FROM payments WHERE user_id <> '' AND paid_at IS NOT NULL AND amount > 0)"""

_CSV_LINE_PATTERN = ",".join([r'([ \t]*"[^"]*"[ \t]*|[^,"]*)'] * 7)
_FIELD_EXPRS = ", ".join(
    f"regexp_extract(line, '^{_CSV_LINE_PATTERN}$', {group_index})"
    for group_index in range(1, 8)
)

UPLOADS = f"""
split AS (
    SELECT *, regexp_full_match(line, '{_CSV_LINE_PATTERN}') AS has_seven,
        [nullif(trim(trim(text, ' ' || chr(9)), '"'), '') FOR text IN [{_FIELD_EXPRS}]] AS fields
    FROM subscriber_csv WHERE line_no > 1 AND trim(line, ' ' || chr(9)) <> ''),
checked AS (
    SELECT *,
        [f IS NOT NULL AND (NOT regexp_full_match(f, '[+-]?[0-9]+') OR TRY_CAST(f AS INT) IS NULL)
         FOR f IN fields] AS no_int,
        CASE WHEN NOT has_seven THEN 'field_count' WHEN no_int[2] THEN 'gender' WHEN no_int[3] THEN 'age'
             WHEN NOT regexp_full_match(fields[5], '[+-]?[0-9]+([.][0-9]+)?') THEN 'pay_num'
             WHEN no_int[6] THEN 'pay_times' END AS reason
    FROM split),
uploaded AS (
    SELECT file_name, fields[1] AS user_id, TRY_CAST(fields[2] AS INT) AS gender, TRY_CAST(fields[3] AS INT) AS age,
           fields[4] AS last_pay_time, TRY_CAST(fields[5] AS DOUBLE) AS pay_num, TRY_CAST(fields[6] AS INT) AS pay_times
    FROM checked WHERE reason IS NULL)"""

MERGED = f"""
merged AS (
    SELECT user_id, gender, age, last_pay_time, pay_num, pay_times, update_id
    FROM (
        SELECT user_id, gender, age, last_pay_time, pay_num, pay_times, false AS closed FROM clean
        UNION ALL BY NAME
        FROM subscriber_updates WHERE if(closed, user_id <> '', {VALIDATION_CHECKS} AND {WITHIN_LIMITS}))
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
        AND NOT closed),
{scoring_ctes("merged", "new_", "2016-07-31")}"""
