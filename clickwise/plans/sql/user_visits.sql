-- Runs of a user's actions with less than half an hour between one and the next.
WITH actions AS (
    SELECT DISTINCT ON (action_id) * FROM visit_actions WHERE user_id IS NOT NULL
), pauses AS (
    SELECT *, epoch(CAST(action_time AS TIMESTAMP)) - epoch(CAST(lag(action_time) OVER by_time AS TIMESTAMP)) AS pause
    FROM actions WINDOW by_time AS (PARTITION BY user_id ORDER BY action_time, action_id)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause >= 1800) OVER (PARTITION BY user_id ORDER BY action_time, action_id) AS visit
    FROM pauses
)
SELECT user_id, min(action_time) AS visit_start, max(action_time) AS visit_end, count(*) AS n_actions,
    arg_min_null(page_id, (action_time, action_id)) AS entry_page, arg_max_null(page_id, (action_time, action_id)) AS exit_page,
    bool_or(coalesce(pay_category_ids <> 'null', false)) AS paid
FROM numbered GROUP BY user_id, visit
