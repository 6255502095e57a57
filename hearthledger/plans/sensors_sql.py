"""Expected-result SQL (DuckDB dialect) for the exact sensor statistics."""

from __future__ import annotations

from hearthledger.plans.silver_sql import SENSOR_STATES_CTE, with_ctes

SENSOR_HOURLY_STATS_SQL = with_ctes(
    SENSOR_STATES_CTE,
    select="""
SELECT entity_id, date_trunc('hour', last_updated_at) AS hour_start, count(*) AS reports,
       min(state_numeric) AS min_value, max(state_numeric) AS max_value, avg(state_numeric) AS mean_value
FROM sensor_states_current
WHERE state_numeric IS NOT NULL AND last_updated_at IS NOT NULL
GROUP BY ALL
""",
)

SENSOR_STATE_DURATIONS_SQL = with_ctes(
    SENSOR_STATES_CTE,
    select="""
, r AS (
    SELECT entity_id, state, last_updated_at AS t,
           lead(last_updated_at) OVER (PARTITION BY entity_id ORDER BY last_updated_at, state) AS nxt
    FROM sensor_states_current
    WHERE last_updated_at IS NOT NULL AND last_updated_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
)
SELECT entity_id, state,
       sum(epoch_us(coalesce(nxt, TIMESTAMPTZ '2027-01-01 00:00:00+00')) - epoch_us(t)) / 1000000.0 AS seconds,
       count(*) AS reports
FROM r GROUP BY ALL
""",
)
