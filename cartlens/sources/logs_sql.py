"""Typed views of the action and ad logs as DuckDB common table expressions, shared by the jobs' SQL statements."""

CLICKS = """
clicks AS (
    SELECT record_id, log_line, received_at, epoch_us(received_at) // 1000 AS received_ms,
           try_cast(split_part(log_line, ',', 1) AS BIGINT) AS ts_ms,
           split_part(log_line, ',', 2) AS area, split_part(log_line, ',', 3) AS city,
           split_part(log_line, ',', 4) AS user_id, split_part(log_line, ',', 5) AS ads_id,
           strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS day, strftime(epoch_ms(ts_ms), '%H:%M') AS hour_minute
    FROM ads_log
    WHERE regexp_matches(log_line, '^[0-9]{1,13}(,[^,]+){4}')
)"""

NON_BLACKLISTED_CLICKS = f"""{CLICKS},
unlisted AS (SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM ads_blacklist))"""

TIMED_ACTIONS = """
timed AS (
    SELECT DISTINCT *, epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS second,
           left(action_time, 10) AS day
    FROM user_visit_action
    WHERE strftime(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = action_time
)"""

SESSION_STEPS = f"""{TIMED_ACTIONS},
steps AS (
    SELECT *, row_number() OVER session AS step, lead(page_id) OVER session AS next_page,
           lead(second) OVER session - second AS dwell
    FROM timed
    WHERE session_id IS NOT NULL
    WINDOW session AS (PARTITION BY session_id ORDER BY second, event_id)
)"""


def split_ids_sql(column: str) -> str:
    """Build SQL that splits a comma-separated list into its non-empty IDs."""
    return f"[id FOR id IN string_split({column}, ',') IF id <> '']"


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL that formats an exact fraction as a percentage with two decimals, rounding half to even."""
    floor = f"({numerator}) * 10000 // ({denominator})"
    twice_remainder = f"({numerator}) * 10000 % ({denominator}) * 2"
    round_up = f"CASE WHEN {twice_remainder} > {denominator} THEN 1 WHEN {twice_remainder} = {denominator} THEN {floor} % 2 ELSE 0 END"
    basis_points = f"({floor} + {round_up})"
    return f"printf('%d.%02d%%', {basis_points}::BIGINT // 100, {basis_points}::BIGINT % 100)"


def json_counts_sql(key: str, count: str, order_by: str) -> str:
    """Build SQL that aggregates counts into a JSON array like ``[{"9":41},{"10":30}]``."""
    return f"'[' || string_agg(json_object({key}, {count})::VARCHAR, ',' ORDER BY {order_by}) || ']'"
