"""DuckDB SQL equivalents of the ``requests`` jobs."""

from cartlens.sources.logs_sql import split_ids_sql

TASKS = r"""
quoted AS (
    SELECT task_id, regexp_replace(params, '([{,]\s*)(\w+)\s*:', '\1"\2":', 'g') AS text FROM task_conditions
),
objects AS (
    SELECT task_id, try_cast(text AS JSON) AS body,
           [nullif(body ->> 'startAge', ''), nullif(body ->> 'endAge', '')] AS ages,
           coalesce(json_type(body) = 'OBJECT', false) AND len([
               age FOR age IN ages
               IF age IS NOT NULL AND (try_cast(age AS INT) IS NULL OR NOT regexp_full_match(age, '[+-]?[0-9]+'))
           ]) = 0 AS is_valid,
           CASE WHEN is_valid THEN body END AS given
    FROM quoted
),
tasks AS (
    SELECT task_id, is_valid,
           nullif(given ->> 'startDate', '') AS start_date, nullif(given ->> 'endDate', '') AS end_date,
           nullif(greatest(try_cast(given ->> 'startAge' AS INT), 0), 0) AS start_age,
           nullif(greatest(try_cast(given ->> 'endAge' AS INT), 0), 0) AS end_age,
           nullif(given ->> 'professionals', '') AS professionals, nullif(given ->> 'city', '') AS city,
           nullif(given ->> 'gender', '') AS gender, nullif(given ->> 'keywords', '') AS keywords,
           nullif(given ->> 'categoryIds', '') AS category_ids,
           nullif(given ->> 'targetPageFlow', '') AS target_page_flow
    FROM objects
)"""

TASK_ACTIONS = f"""{TASKS},
task_actions AS (
    SELECT t.*, a.*, u.professional, u.gender AS user_gender
    FROM user_visit_action a
    JOIN user_info u USING (user_id)
    JOIN tasks t
      ON t.is_valid
     AND (start_date IS NULL OR action_date >= start_date) AND (end_date IS NULL OR action_date <= end_date)
     AND (start_age IS NULL OR age >= start_age) AND (end_age IS NULL OR age <= end_age)
)"""

SELECTED_ACTIONS = """
chosen AS (
    SELECT a.* FROM user_visit_action a JOIN user_info u USING (user_id)
    WHERE action_date BETWEEN '2019-07-17' AND '2019-07-25' AND age BETWEEN 20 AND 50
)"""

TASK_CONDITIONS_PARSE = f"WITH {TASKS} SELECT * FROM tasks"

FILTERED_ACTIONS = f"WITH {SELECTED_ACTIONS} SELECT * FROM chosen"

TASK_AUDIENCE_COUNTS = f"""
WITH {TASK_ACTIONS},
audience AS (
    SELECT * FROM task_actions
    WHERE (gender IS NULL OR gender = user_gender)
      AND (professionals IS NULL OR list_contains({split_ids_sql("professionals")}, professional))
      AND (city IS NULL OR list_contains({split_ids_sql("city")}, city_id::VARCHAR))
      AND (keywords IS NULL OR list_contains({split_ids_sql("keywords")}, search_keyword))
      AND (category_ids IS NULL OR list_contains({split_ids_sql("category_ids")}, click_category_id::VARCHAR))
)
SELECT task_id, count(event_id) AS action_count, count(DISTINCT session_id) AS session_count,
       count(DISTINCT user_id) AS user_count
FROM tasks LEFT JOIN audience USING (task_id)
WHERE tasks.is_valid
GROUP BY task_id"""
