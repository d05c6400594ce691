"""DuckDB SQL equivalents of the change feed queries."""

from tierwise.plans.inputs_sql import MERGED, SUBSCRIBERS

MERGE_CUSTOMER_UPDATES = f"WITH {SUBSCRIBERS}, {MERGED} FROM merged"

REFRESH_SCORES = f"""WITH {SUBSCRIBERS}, {MERGED}
SELECT user_id, a.customer_value_level AS old_level, b.customer_value_level AS new_level, b.R, b.F, b.M
FROM result AS a FULL JOIN new_result AS b USING (user_id)
WHERE old_level IS DISTINCT FROM new_level"""
