"""Reference SQL for the batch jobs, written for DuckDB over the landed tables.

Each constant states in plain SQL what one job returns, over views named after
the landed tables (``sensor_readings`` and so on). The tests run these
statements in DuckDB and compare them with the Spark jobs. Times are turned
into UTC wall-clock timestamps first, so results do not depend on the DuckDB
session's zone.
"""

from __future__ import annotations

# --- shared steps ------------------------------------------------------------

BRONZE_CTE = """bronze AS (
  SELECT source, parameter_id, sensor_id, location_id, value, lat, lon, ts, ingested_at,
         timezone('UTC', ts_ts) AS ts_ts, timezone('UTC', ingested_at_ts) AS ingested_at_ts,
         event_date
  FROM sensor_readings)"""

VALID_CTE = """valid AS (
  SELECT * FROM bronze
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND ts_ts IS NOT NULL
    AND value BETWEEN 0 AND 1000 AND NOT isnan(value))"""

SILVER_ORDER = """ingested_at_ts DESC NULLS LAST, sensor_id ASC NULLS FIRST, value ASC NULLS FIRST,
  lat ASC NULLS FIRST, lon ASC NULLS FIRST, parameter_id ASC NULLS FIRST, ts ASC NULLS FIRST,
  ingested_at ASC NULLS FIRST, source ASC NULLS FIRST, event_date ASC NULLS FIRST"""

RANKED_CTE = f"""ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, ts_ts ORDER BY {SILVER_ORDER}) AS rn
  FROM valid)"""

SILVER_CTE = """silver AS (
  SELECT source, parameter_id, sensor_id, location_id, value, lat, lon, ts, ingested_at,
         ts_ts, ingested_at_ts, CAST(ts_ts AS DATE) AS event_date
  FROM ranked WHERE rn = 1)"""

GOLD_CTE = """gold AS (
  SELECT CAST(window_start AS DATE) AS event_date, location_id, window_start,
         window_start + INTERVAL 15 MINUTE AS window_end, pm25_avg, samples
  FROM (
    SELECT location_id,
           make_timestamp(epoch_us(ts_ts) - epoch_us(ts_ts) % 900000000) AS window_start,
           avg(value) AS pm25_avg, count(*) AS samples
    FROM silver WHERE parameter_id = 2
    GROUP BY ALL))"""

BASE_CTE = """base AS (
  SELECT location_id, window_start, pm25_avg, samples, CAST(window_start AS DATE) AS date,
         CAST(hour(window_start) AS INTEGER) AS hour, dayname(window_start) AS dow
  FROM gold
  WHERE window_start >= (SELECT max(window_start) FROM gold) - INTERVAL 365 DAY
    AND pm25_avg BETWEEN 0 AND 500)"""

CATEGORY = """CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL
       WHEN {x} < 12 THEN 'Good' WHEN {x} < 35.5 THEN 'Moderate' WHEN {x} < 55.5 THEN 'USG'
       WHEN {x} < 150.5 THEN 'Unhealthy' WHEN {x} < 250.5 THEN 'Very Unhealthy'
       ELSE 'Hazardous' END"""

TOP_CTE = """top AS (
  SELECT location_id, count(*) AS windows FROM base WHERE location_id IS NOT NULL
  GROUP BY location_id ORDER BY windows DESC, location_id ASC LIMIT 12)"""

SERIES_CTE = f"""series AS (
  SELECT location_id, window_start, pm25_avg, samples, {CATEGORY.format(x='pm25_avg')} AS category,
         hour, dow, date
  FROM base WHERE location_id IN (SELECT location_id FROM top))"""

DAILY_CTE = """daily AS (
  SELECT location_id, date, pm25_daily_avg, intervals,
         CAST(pm25_daily_avg > 35 AS INTEGER) AS exceed_epa_35,
         CAST(pm25_daily_avg > 15 AS INTEGER) AS exceed_who_15
  FROM (SELECT location_id, date, avg(pm25_avg) AS pm25_daily_avg, CAST(sum(samples) AS BIGINT) AS intervals
        FROM base WHERE location_id IS NOT NULL GROUP BY location_id, date))"""

POSITION_CTE = """position AS (
  SELECT location_id, lat, lon, ts_ts AS last_seen FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY ts_ts DESC, sensor_id ASC NULLS FIRST,
           value ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST) AS pn
    FROM silver WHERE location_id IS NOT NULL) WHERE pn = 1)"""

MEDIAN_CTE = """med AS (
  SELECT location_id, median(pm25_avg) AS pm25_avg, max(window_start) AS latest_window
  FROM base
  WHERE location_id IS NOT NULL
    AND window_start >= (SELECT max(window_start) FROM base) - INTERVAL 24 HOUR
  GROUP BY location_id)"""

MAP_CTE = f"""map AS (
  SELECT p.location_id, p.lat, p.lon, p.last_seen, m.pm25_avg, m.latest_window,
         {CATEGORY.format(x='m.pm25_avg')} AS category
  FROM position p LEFT JOIN med m USING (location_id))"""

BOARD_CTE = """board AS (
  SELECT location_id, CAST(sum(exceed_who_15) AS BIGINT) AS who_exceed_days,
         CAST(sum(exceed_epa_35) AS BIGINT) AS epa_exceed_days, avg(pm25_daily_avg) AS avg_pm25,
         count(DISTINCT date) AS days
  FROM daily
  WHERE date >= CAST((SELECT max(window_start) FROM base) AS DATE) - 30
  GROUP BY location_id)"""

SERVING_CTE = """serving AS (
  SELECT location_id, window_start, window_end, pm25_avg, CAST(samples AS INTEGER) AS samples
  FROM gold WHERE location_id IS NOT NULL AND window_start IS NOT NULL)"""

SERVING_DAILY_CTE = """sdaily AS (
  SELECT location_id, CAST(window_start AS DATE) AS date, avg(pm25_avg) AS pm25_daily_avg,
         CAST(sum(samples) AS INTEGER) AS samples
  FROM serving GROUP BY ALL)"""


def with_steps(*steps: str, select: str) -> str:
    return "WITH " + ",\n".join(steps) + "\n" + select


_TO_SILVER = (BRONZE_CTE, VALID_CTE, RANKED_CTE, SILVER_CTE)
_TO_GOLD = _TO_SILVER + (GOLD_CTE,)
_TO_BASE = _TO_GOLD + (BASE_CTE,)
_TO_DAILY = _TO_BASE + (DAILY_CTE,)
_TO_BOARD = _TO_DAILY + (BOARD_CTE,)
_TO_SERIES = _TO_BASE + (TOP_CTE, SERIES_CTE)
_TO_MAP = _TO_BASE + (POSITION_CTE, MEDIAN_CTE, MAP_CTE)
_TO_SERVING = _TO_GOLD + (SERVING_CTE,)

# --- one statement per job ---------------------------------------------------

SILVER_READINGS_SQL = with_steps(*_TO_SILVER, select="SELECT * FROM silver")

SILVER_SENSOR_KEYED_SQL = with_steps(
    BRONZE_CTE,
    VALID_CTE,
    select="""SELECT source, parameter_id, sensor_id, location_id, value, lat, lon, ts, ingested_at,
       ts_ts, ingested_at_ts, CAST(ts_ts AS DATE) AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY location_id, sensor_id, parameter_id, ts_ts
        ORDER BY ingested_at_ts DESC NULLS LAST, value ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST,
                 ts ASC NULLS FIRST, ingested_at ASC NULLS FIRST, source ASC NULLS FIRST) AS rn
      FROM valid) WHERE rn = 1""",
)

SILVER_REJECTS_SQL = with_steps(
    BRONZE_CTE,
    VALID_CTE,
    RANKED_CTE,
    select="""SELECT * EXCLUDE (rn) FROM (
  SELECT *, NULL AS rn,
    CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing_coordinates'
         WHEN ts_ts IS NULL THEN 'bad_time' ELSE 'out_of_range' END AS reason
  FROM bronze
  WHERE NOT (lat IS NOT NULL AND lon IS NOT NULL AND ts_ts IS NOT NULL
             AND coalesce(value BETWEEN 0 AND 1000 AND NOT isnan(value), false))
  UNION ALL
  SELECT *, 'superseded' AS reason FROM ranked WHERE rn > 1)""",
)

GOLD_PM25_WINDOWS_SQL = with_steps(*_TO_GOLD, select="SELECT * FROM gold")

GOLD_ALL_POLLUTANT_WINDOWS_SQL = with_steps(
    *_TO_SILVER,
    select="""SELECT location_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, pm25_avg, samples
FROM (SELECT location_id, make_timestamp(epoch_us(ts_ts) - epoch_us(ts_ts) % 900000000) AS window_start,
             avg(value) AS pm25_avg, count(*) AS samples
      FROM silver GROUP BY ALL)""",
)

DASHBOARD_BASE_SQL = with_steps(*_TO_BASE, select="SELECT * FROM base")

TOP_LOCATIONS_SQL = with_steps(*_TO_BASE, TOP_CTE, select="SELECT * FROM top")

TIMESERIES_EXPORT_SQL = with_steps(*_TO_SERIES, select="SELECT * FROM series ORDER BY location_id, window_start")

DAILY_EXPORT_SQL = with_steps(*_TO_DAILY, select="SELECT * FROM daily")

LAST_POSITION_SQL = with_steps(*_TO_SILVER, POSITION_CTE, select="SELECT * FROM position")

MEDIAN_24H_SQL = with_steps(*_TO_BASE, MEDIAN_CTE, select="SELECT * FROM med")

LATEST_MAP_SQL = with_steps(*_TO_MAP, select="SELECT * FROM map")

EXCEEDANCE_LEADERBOARD_SQL = with_steps(
    *_TO_BOARD, select="SELECT * FROM board ORDER BY who_exceed_days DESC, avg_pm25 DESC, location_id ASC"
)

GOLD_SNAPSHOT_SQL = with_steps(
    *_TO_GOLD,
    select="""SELECT * FROM (
  SELECT * FROM gold ORDER BY window_start DESC, location_id ASC NULLS LAST LIMIT 5000)
ORDER BY window_start ASC, location_id DESC NULLS FIRST""",
)

CALENDAR_HEATMAP_SQL = with_steps(
    *_TO_DAILY,
    select="""SELECT dayname(date) AS weekday, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday_index,
       CAST(month(date - CAST(dayofweek(date) AS INTEGER)) AS INTEGER) AS month,
       avg(pm25_daily_avg) AS pm25_mean
FROM daily GROUP BY ALL ORDER BY weekday_index, month""",
)

KPI_EXCEED_DAYS_SQL = with_steps(
    *_TO_BOARD, select="SELECT CAST(coalesce(sum(who_exceed_days), 0) AS BIGINT) AS exceed_days FROM board"
)

KPI_ACTIVE_LOCATIONS_SQL = with_steps(*_TO_MAP, select="SELECT count(DISTINCT location_id) AS locations FROM map")

KPI_MEDIAN_24H_SQL = with_steps(*_TO_MAP, select="SELECT median(pm25_avg) AS median_pm25 FROM map")

KPI_LAST_INGEST_SQL = with_steps(*_TO_MAP, select="SELECT max(last_seen) AS last_reading FROM map")

MAP_MARKS_SQL = with_steps(
    *_TO_MAP,
    select="""SELECT location_id, category, avg(lat) AS lat, avg(lon) AS lon, sum(pm25_avg) AS pm25_sum
FROM map GROUP BY ALL""",
)

NETWORK_AVERAGE_SQL = with_steps(
    *_TO_SERIES, select="SELECT window_start, avg(pm25_avg) AS pm25_mean FROM series GROUP BY window_start"
)

ROLLING_TREND_SQL = with_steps(
    *_TO_SERIES,
    select="""SELECT window_start, pm25_mean,
       avg(pm25_mean) OVER (ORDER BY window_start ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS trend
FROM (SELECT window_start, avg(pm25_avg) AS pm25_mean FROM series GROUP BY window_start)""",
)

DASHBOARD_LEADERBOARD_SQL = with_steps(
    *_TO_BOARD,
    select="""SELECT location_id, who_exceed_days AS exceed_days, avg_pm25 FROM (
  SELECT * FROM board WHERE avg_pm25 > 0 ORDER BY avg_pm25 DESC, location_id ASC LIMIT 25)
ORDER BY location_id DESC""",
)

HOUR_WEEKDAY_PROFILE_SQL = with_steps(
    *_TO_BASE,
    select="""SELECT dow, hour, count(*) AS windows, avg(pm25_avg) AS pm25_mean
FROM base WHERE location_id IS NOT NULL GROUP BY dow, hour""",
)

CATEGORY_WINDOW_COUNTS_SQL = with_steps(
    *_TO_BASE,
    select=f"""SELECT location_id, {CATEGORY.format(x='pm25_avg')} AS category, count(*) AS windows
FROM base WHERE location_id IS NOT NULL GROUP BY ALL""",
)

LOCATION_DAILY_COVERAGE_SQL = with_steps(
    *_TO_GOLD,
    select="""SELECT location_id, event_date, count(*) AS windows, CAST(sum(samples) AS BIGINT) AS samples,
       count(*) / 96.0 AS coverage
FROM gold WHERE location_id IS NOT NULL GROUP BY location_id, event_date""",
)

ACTIVE_LOCATIONS_DAILY_SQL = with_steps(
    *_TO_SILVER,
    select="""SELECT event_date, CAST(count(DISTINCT location_id) AS DOUBLE) AS locations_estimate
FROM silver WHERE location_id IS NOT NULL GROUP BY event_date""",
)

BRONZE_QUALITY_REPORT_SQL = with_steps(
    BRONZE_CTE,
    VALID_CTE,
    RANKED_CTE,
    select="""SELECT b.event_date, b.rows, b.missing_coordinates, b.bad_time, b.out_of_range,
       b.valid - coalesce(k.kept, 0) AS superseded, coalesce(k.kept, 0) AS kept
FROM (
  SELECT event_date, count(*) AS rows,
         count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS missing_coordinates,
         count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND ts_ts IS NULL) AS bad_time,
         count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND ts_ts IS NOT NULL
                          AND NOT coalesce(value BETWEEN 0 AND 1000 AND NOT isnan(value), false)) AS out_of_range,
         count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND ts_ts IS NOT NULL
                          AND coalesce(value BETWEEN 0 AND 1000 AND NOT isnan(value), false)) AS valid
  FROM bronze GROUP BY event_date) b
LEFT JOIN (SELECT event_date, count(*) AS kept FROM ranked WHERE rn = 1 GROUP BY event_date) k
  ON b.event_date IS NOT DISTINCT FROM k.event_date""",
)

DUPLICATE_DELIVERY_STATS_SQL = with_steps(
    BRONZE_CTE,
    VALID_CTE,
    select="""SELECT location_id, CAST(sum(n) AS BIGINT) AS valid_rows, count(*) AS readings,
       count(*) FILTER (WHERE n > 1) AS redelivered, count(*) FILTER (WHERE nv > 1) AS conflicting
FROM (SELECT location_id, ts_ts, count(*) AS n, count(DISTINCT value) AS nv
      FROM valid WHERE location_id IS NOT NULL GROUP BY location_id, ts_ts)
GROUP BY location_id""",
)

LATE_READINGS_SQL = with_steps(
    BRONZE_CTE,
    select="""SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at_ts) - epoch_us(ts_ts) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at_ts) - epoch_us(ts_ts) < 0) AS early_rows,
       max(epoch_us(ingested_at_ts) - epoch_us(ts_ts)) / 3600000000.0 AS max_delay_hours
FROM bronze WHERE ts_ts IS NOT NULL AND ingested_at_ts IS NOT NULL GROUP BY event_date""",
)

SERVING_DAILY_AVG_SQL = with_steps(*_TO_SERVING, SERVING_DAILY_CTE, select="SELECT * FROM sdaily")

SERVING_LATEST_WINDOW_SQL = with_steps(
    *_TO_SERVING,
    select="""SELECT location_id, window_start AS last_seen, pm25_avg, samples FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY window_start DESC) AS rn FROM serving)
WHERE rn = 1""",
)

SERVING_CONSTRAINT_VIOLATIONS_SQL = with_steps(
    *_TO_GOLD,
    select="""SELECT CASE WHEN location_id IS NULL OR window_start IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS kind,
       location_id, window_start, count(*) AS rows
FROM gold GROUP BY location_id, window_start
HAVING location_id IS NULL OR window_start IS NULL OR count(*) > 1""",
)

LAYER_ROW_COUNTS_SQL = with_steps(
    *_TO_SERVING,
    SERVING_DAILY_CTE,
    select="""SELECT 'bronze' AS layer, count(*) AS rows FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(*) FROM gold
UNION ALL SELECT 'serving', count(*) FROM serving
UNION ALL SELECT 'daily', count(*) FROM sdaily""",
)

DASHBOARD_EXPORT_COUNTS_SQL = with_steps(
    *_TO_BASE,
    TOP_CTE,
    SERIES_CTE,
    DAILY_CTE,
    BOARD_CTE,
    POSITION_CTE,
    MEDIAN_CTE,
    MAP_CTE,
    select="""SELECT 'ts_15min' AS export, count(*) AS rows FROM series
UNION ALL SELECT 'daily', count(*) FROM daily
UNION ALL SELECT 'latest_map', count(*) FROM map
UNION ALL SELECT 'exceedance_30d', count(*) FROM board""",
)

LOCATION_TREND_SQL = with_steps(
    *_TO_BASE,
    select="""SELECT location_id, window_start, pm25_avg,
       avg(pm25_avg) OVER (PARTITION BY location_id ORDER BY window_start
                           ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS trend
FROM base WHERE location_id IS NOT NULL""",
)
