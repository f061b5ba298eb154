"""DuckDB SQL equivalents of the final ``dashboard`` results."""

from cartlens.plans.ad_totals_sql import (
    DAY_AREA_ADS_TOP3_JSON,
    DAY_AREA_CITY_ADS,
    FINAL_REFRESH,
    build_top_ads_json_sql,
)
from cartlens.sources.logs_sql import NON_BLACKLISTED_CLICKS, json_counts_sql
from cartlens.streaming.blacklist_sql import (
    PASSED_CLICKS,
    STREAM_BLACKLIST_USERS,
    STREAM_USER_COUNTERS,
)


def _build_last_hour_sql(clicks_table: str) -> str:
    return f"""
SELECT ads_id, {json_counts_sql("hour_minute", "click_count", "hour_minute")} AS minutes_json
FROM (
    SELECT ads_id, hour_minute, count(*) AS click_count FROM {clicks_table}
    WHERE received_ms >= {FINAL_REFRESH} - 3600000 GROUP BY ALL
)
GROUP BY ads_id"""


STREAM_DAY_AREA_CITY_ADS = DAY_AREA_CITY_ADS

STREAM_DAY_AREA_ADS_TOP3 = DAY_AREA_ADS_TOP3_JSON

STREAM_LAST_HOUR_ADS_CLICK = (
    f"WITH {NON_BLACKLISTED_CLICKS} {_build_last_hour_sql('unlisted')}"
)

REALTIME_ADS_RUN = f"""
WITH {PASSED_CLICKS}
SELECT 'day:area:city:ads' AS store_key, concat_ws(':', day, area, city, ads_id) AS store_field,
       count(*)::VARCHAR AS store_value
FROM passed GROUP BY 2
UNION ALL SELECT 'area:ads:top3:' || day, area, top_json FROM ({build_top_ads_json_sql("passed")})
UNION ALL SELECT 'last:hour:clcik', * FROM ({_build_last_hour_sql("passed")})
UNION ALL SELECT 'day:userId:adsId', counter_field, click_count::VARCHAR FROM ({STREAM_USER_COUNTERS})
UNION ALL SELECT 'blacklist', user_id, '1' FROM ({STREAM_BLACKLIST_USERS})"""
