"""DuckDB reference query for ``recovery``: the result of an uninterrupted run."""

from cartlens.streaming.blacklist_sql import PASSED_CLICKS

REALTIME_RESTART_RECOVERY = f"""
WITH {PASSED_CLICKS} SELECT day, area, ads_id, count(*) AS click_count FROM passed GROUP BY ALL"""
