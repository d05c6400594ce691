"""DuckDB SQL equivalents of the CSV upload queries."""

from tierwise.plans.inputs_sql import UPLOADS

READ_CUSTOMER_CSV = f"WITH {UPLOADS} FROM uploaded"

MALFORMED_CSV_LINES = f"WITH {UPLOADS} SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"

INFER_CSV_COLUMN_TYPES = f"""WITH {UPLOADS},
cells AS (
    SELECT file_name, unnest(['user_id', 'gender', 'age', 'last_pay_time', 'pay_num', 'pay_times', 'remark'])
        AS column_name, unnest(if(has_seven, fields, [])) AS text
    FROM (SELECT DISTINCT file_name FROM subscriber_csv) LEFT JOIN split USING (file_name))
SELECT file_name, column_name,
    CASE WHEN NOT coalesce(bool_and(regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?')), false) THEN 'string'
         WHEN bool_or(text LIKE '%.%') OR count(TRY_CAST(text AS BIGINT)) < count(text) THEN 'double'
         WHEN count(TRY_CAST(text AS INT)) < count(text) THEN 'bigint'
         ELSE 'int' END AS inferred_type,
    count(text) AS n_values
FROM cells GROUP BY file_name, column_name"""

LOAD_CUSTOMER_TABLE_JOB = f"""WITH {UPLOADS}
SELECT file_name, count(line) AS n_lines, count(reason) AS n_malformed, count(line) - count(reason) AS n_loaded
FROM (SELECT DISTINCT file_name FROM subscriber_csv) LEFT JOIN checked USING (file_name) GROUP BY file_name"""
