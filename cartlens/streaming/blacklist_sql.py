"""DuckDB SQL equivalents of the final ``blacklist`` results, assuming no two users share a counter."""

from cartlens.sources.logs_sql import NON_BLACKLISTED_CLICKS

PASSED_CLICKS = f"""{NON_BLACKLISTED_CLICKS},
counted AS (
    SELECT *, coalesce(click_count, 0) + row_number() OVER (PARTITION BY counter_field ORDER BY received_at) AS number
    FROM (SELECT *, concat_ws(':', day, user_id, ads_id) AS counter_field FROM unlisted)
    LEFT JOIN ads_user_counters USING (counter_field)
),
blocks AS (
    SELECT user_id, (min(received_ms) // 2000 + 1) * 2000 AS listed_from_ms FROM counted WHERE number > 100 GROUP BY 1
),
passed AS (
    SELECT * EXCLUDE (click_count) FROM counted LEFT JOIN blocks USING (user_id)
    WHERE listed_from_ms IS NULL OR received_ms < listed_from_ms
)"""

STREAM_BLACKLIST_USERS = f"WITH {PASSED_CLICKS} FROM blocks UNION ALL SELECT user_id, NULL FROM ads_blacklist"

STREAM_BLACKLIST_FILTER = f"WITH {PASSED_CLICKS} SELECT record_id, ts_ms, area, city, user_id, ads_id FROM passed"

STREAM_USER_COUNTERS = f"""
WITH {PASSED_CLICKS}
SELECT counter_field, sum(click_count)::BIGINT AS click_count
FROM (FROM ads_user_counters UNION ALL SELECT counter_field, 1 FROM passed) GROUP BY 1"""
