"""DuckDB SQL equivalents of the cleaning and scoring queries."""

from tierwise.plans.inputs_sql import SUBSCRIBERS

CLEAN_CUSTOMERS = f"WITH {SUBSCRIBERS} SELECT user_id, gender, age, last_pay_time, pay_num, pay_times FROM clean"

RFM_METRICS = f"WITH {SUBSCRIBERS} SELECT user_id, R, consume_days, consume_months, F, M, is_repeat_customer FROM clean"

RFM_SCORES = f"""WITH {SUBSCRIBERS}
SELECT user_id, R_score, F_score, M_score, rfm_total_score, customer_value_level FROM clean"""

RFM_RESULT = f"WITH {SUBSCRIBERS} FROM result"

QUINTILE_SCORES = f"""WITH {SUBSCRIBERS},
fifths AS (
    SELECT user_id, rfm_total_score,
        (1 + 5 * (rank() OVER (ORDER BY R DESC) - 1) // count(*) OVER ())::INT AS r_quintile,
        (1 + 5 * (rank() OVER (ORDER BY F) - 1) // count(*) OVER ())::INT AS f_quintile,
        (1 + 5 * (rank() OVER (ORDER BY M) - 1) // count(*) OVER ())::INT AS m_quintile
    FROM result)
SELECT user_id, r_quintile, f_quintile, m_quintile, r_quintile + f_quintile + m_quintile AS quintile_total,
       rfm_total_score
FROM fifths"""
