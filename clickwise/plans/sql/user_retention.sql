-- Users of each first active day who are active again so many days later.
WITH days AS (
    SELECT DISTINCT user_id, TRY_CAST(substr(action_time, 1, 10) AS DATE) AS day FROM visit_actions
    WHERE user_id IS NOT NULL AND regexp_full_match(substr(action_time, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), firsts AS (
    SELECT user_id, min(day) AS cohort FROM days WHERE day IS NOT NULL GROUP BY user_id
), sizes AS (
    SELECT cohort, count(*) AS cohort_users FROM firsts GROUP BY cohort
)
SELECT CAST(cohort AS VARCHAR) AS cohort_day, CAST(day - cohort AS BIGINT) AS days_since,
    CAST(count(*) AS BIGINT) AS active_users, any_value(cohort_users) AS cohort_users,
    count(*) / any_value(cohort_users) AS retention
FROM days JOIN firsts USING (user_id) JOIN sizes USING (cohort)
WHERE day IS NOT NULL
GROUP BY cohort, day
