"""DuckDB SQL equivalents of the ``journeys`` jobs."""

from cartlens.sources.logs_sql import SESSION_STEPS

PAGE_FUNNEL_ORDERED = f"""
WITH RECURSIVE {SESSION_STEPS},
reached AS (
    SELECT session_id, page_id, min(step) AS step FROM steps WHERE page_id = 1 GROUP BY ALL
    UNION ALL
    SELECT session_id, steps.page_id, min(steps.step)
    FROM reached JOIN steps USING (session_id)
    WHERE steps.page_id = reached.page_id + 1 AND steps.step > reached.step
    GROUP BY ALL
)
SELECT page_id::INT AS step, page_id, count(session_id) AS session_count,
       count(session_id) / nullif(lag(count(session_id)) OVER (ORDER BY page_id), 0) AS step_rate
FROM range(1, 8) path(page_id) LEFT JOIN reached USING (page_id) GROUP BY page_id"""

TOP_PAGE_PATHS = f"""
WITH {SESSION_STEPS},
paths AS (
    SELECT session_id, page_id || '->' || lead(page_id, 1) OVER stops || '->' || lead(page_id, 2) OVER stops
                               || '->' || lead(page_id, 3) OVER stops AS path
    FROM steps WHERE page_id IS DISTINCT FROM next_page
    WINDOW stops AS (PARTITION BY session_id ORDER BY step)
),
counts AS (
    SELECT path, count(DISTINCT session_id) AS session_count, count(*) AS path_count
    FROM paths WHERE path IS NOT NULL GROUP BY path
)
SELECT row_number() OVER (ORDER BY session_count DESC, path_count DESC, path)::INT AS place, *
FROM counts QUALIFY place <= 100"""

PAGE_ENTRY_EXIT_DWELL = f"""
WITH {SESSION_STEPS}
SELECT page_id, count(*) AS action_count, count(*) FILTER (step = 1) AS entry_count,
       count(*) FILTER (dwell IS NULL) AS exit_count, count(*) FILTER (step = 1 AND dwell IS NULL) AS bounce_count,
       avg(dwell) AS mean_dwell, median(dwell) AS median_dwell
FROM steps GROUP BY page_id"""

SORTED_DWELLS = f"""
WITH {SESSION_STEPS}
SELECT page_id, day, list(dwell ORDER BY dwell) AS dwells FROM steps WHERE dwell IS NOT NULL GROUP BY ALL"""

PAGE_ORDER_PROBABILITY = f"""
WITH RECURSIVE {SESSION_STEPS},
kept AS (
    SELECT page_id, order_product_ids IS NOT NULL AS orders, CASE WHEN NOT orders THEN next_page END AS next_page
    FROM steps
    QUALIFY count(order_product_ids) OVER (PARTITION BY session_id ORDER BY step) = orders::INT
),
chances AS MATERIALIZED (
    SELECT page_id, orders, next_page, count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS chance
    FROM kept GROUP BY 1, 2, 3
),
walkers AS (
    SELECT DISTINCT page_id AS origin, page_id, false AS orders, 1::DOUBLE AS mass FROM chances
    UNION ALL
    SELECT origin, next_page, chances.orders, sum(mass * chance)
    FROM walkers JOIN chances USING (page_id) WHERE mass > 1e-16 GROUP BY ALL
)
SELECT origin AS page_id, (SELECT count(*) FROM kept WHERE page_id = origin) AS action_count,
       coalesce(sum(mass) FILTER (orders), 0) AS order_probability,
       sum(mass) FILTER (walkers.page_id IS NOT NULL) AS expected_steps
FROM walkers GROUP BY origin"""

FREQUENT_PAGE_SEQUENCES = f"""
WITH RECURSIVE {SESSION_STEPS},
total AS (SELECT count(DISTINCT session_id) AS sessions FROM steps),
held AS (
    SELECT session_id, page_id::VARCHAR AS pattern, 1 AS page_count, min(step) AS step FROM steps GROUP BY ALL
    UNION ALL
    SELECT session_id, pattern || '->' || page_id AS longer, page_count + 1, min(steps.step)
    FROM held JOIN steps USING (session_id)
    WHERE steps.step > held.step AND page_count < 4
    GROUP BY 1, 2, 3
    QUALIFY count(*) OVER (PARTITION BY longer) * 10 >= (FROM total)
)
SELECT pattern, page_count, count(*) AS session_count, count(*) / (FROM total) AS support
FROM held WHERE page_count > 1 GROUP BY 1, 2"""
