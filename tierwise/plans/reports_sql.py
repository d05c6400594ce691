"""DuckDB SQL equivalents of the report queries."""

from tierwise.plans.inputs_sql import LEVELS, SUBSCRIBERS

KPI_REPORT = f"""WITH {SUBSCRIBERS}
SELECT count(*) AS total_users, avg(age) AS avg_age, 100 * avg((gender = 1)::INT) AS male_pct,
       100 * avg((gender = 2)::INT) AS female_pct, 100 * avg(is_repeat_customer) AS repeat_pct, avg(M) AS avg_m,
       avg(M) FILTER (customer_value_level = '高价值客户') AS high_value_avg_m
FROM result"""

LEVEL_DISTRIBUTION = f"""WITH {SUBSCRIBERS}
SELECT customer_value_level, count(*) AS users, 100 * count(*) / sum(count(*)) OVER () AS pct, avg(M) AS avg_m,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS size_rank,
       (rank() OVER (ORDER BY sum(round(100 * M)) / count(*) DESC))::INT AS spend_rank
FROM result GROUP BY customer_value_level"""

GENDER_DISTRIBUTION = f"""WITH {SUBSCRIBERS}
SELECT if(gender = 1, '男性', '女性') AS gender_label, count(*) AS users, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM result GROUP BY gender"""

REPEAT_DISTRIBUTION = f"""WITH {SUBSCRIBERS}
SELECT if(is_repeat_customer = 1, '复购客户', '非复购客户') AS repeat_label, count(*) AS users,
       100 * count(*) / sum(count(*)) OVER () AS pct
FROM result GROUP BY is_repeat_customer"""

AGE_HISTOGRAM = f"""WITH {SUBSCRIBERS},
bins AS (
    SELECT unnest(range(15))::INT AS bin, avg(age) AS avg_age,
           min(age) - if(min(age) = max(age), 0.5, 0) AS lo, max(age) + if(min(age) = max(age), 0.5, 0) AS hi
    FROM result HAVING count(*) > 0)
SELECT bin, (lo + bin * (hi - lo) / 15)::DOUBLE AS age_from, (lo + (bin + 1) * (hi - lo) / 15)::DOUBLE AS age_to,
       count(age) AS users, avg_age
FROM bins LEFT JOIN result
    ON 15 * (age - lo) >= bin * (hi - lo) AND (15 * (age - lo) < (bin + 1) * (hi - lo) OR bin = 14)
GROUP BY bin, lo, hi, avg_age"""

LEVEL_RADAR = f"""WITH {SUBSCRIBERS},
levels AS (
    SELECT customer_value_level, avg(M) AS avg_m, 100 * avg(is_repeat_customer) AS repeat_pct, avg(age) AS avg_age
    FROM {LEVELS} LEFT JOIN result USING (customer_value_level)
    WHERE customer_value_level <> '低价值客户' GROUP BY customer_value_level)
SELECT *, avg_m / nullif(max(avg_m) OVER (), 0) AS avg_m_norm,
          repeat_pct / nullif(max(repeat_pct) OVER (), 0) AS repeat_pct_norm,
          avg_age / nullif(max(avg_age) OVER (), 0) AS avg_age_norm
FROM levels"""

PERSONA_JOB = f"""WITH {SUBSCRIBERS},
described AS (
    SELECT *, if(gender = 1, '男性', '女性') AS sex, customer_value_level AS level,
        CASE WHEN age < 25 THEN '15-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
             WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65-80' END AS band
    FROM result)
SELECT coalesce(band, 'all') AS age_band, coalesce(sex, 'all') AS gender_label,
       coalesce(level, 'all') AS customer_value_level,
       count(*) AS users, avg(M) AS avg_m, 100 * avg(is_repeat_customer) AS repeat_pct
FROM described GROUP BY CUBE (band, sex, level) HAVING count(*) > 0"""

RFM_SCORE_CELLS = f"""WITH {SUBSCRIBERS},
cells AS (
    SELECT R_score, F_score, M_score, count(user_id) AS users, coalesce(sum(M), 0) AS total_m, avg(M) AS avg_m
    FROM (SELECT (i // 25 + 1)::INT AS R_score, (i // 5 % 5 + 1)::INT AS F_score, (i % 5 + 1)::INT AS M_score
          FROM range(125) AS grid(i))
    LEFT JOIN result USING (R_score, F_score, M_score) GROUP BY ALL)
SELECT *, 100 * total_m / nullif(sum(total_m) OVER (), 0) AS spend_pct FROM cells"""

TOP_CUSTOMERS_PER_LEVEL = f"""WITH {SUBSCRIBERS}
SELECT customer_value_level,
       (row_number() OVER (PARTITION BY customer_value_level ORDER BY M DESC, F DESC, R, user_id))::INT AS place,
       user_id, R, F, M
FROM result QUALIFY place <= 100"""

SPEND_CONCENTRATION = f"""WITH {SUBSCRIBERS},
placed AS (
    SELECT M, (100 * (row_number() OVER (ORDER BY M DESC) - 1) // count(*) OVER () + 1)::INT AS top_percent FROM result)
SELECT top_percent, count(*) AS users, min(M) AS min_m, sum(M) AS total_m,
       100 * sum(sum(M)) OVER (ORDER BY top_percent) / nullif(sum(sum(M)) OVER (), 0) AS cumulative_pct
FROM placed GROUP BY top_percent"""
