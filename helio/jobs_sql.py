"""DuckDB SQL stating, independently, the results of the jobs in ``helio.jobs``.

Each ``<JOB>_SQL`` constant computes, from the five raw tables registered as
views under their own names, what the job of the same name returns with its
default parameters.  The SQL is written independently of the Spark code (set
logic instead of struct tricks where possible) and serves as a test oracle.
"""

from __future__ import annotations

_NUM_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _num(x: str) -> str:
    """Text to double when it is a plain decimal literal, else NULL."""
    return f"(CASE WHEN regexp_matches({x}, '{_NUM_RE}') THEN CAST({x} AS DOUBLE) END)"


def _round(x: str, n: int) -> str:
    """Python-style rounding of a double (exact binary value, ties to even), as SQL text."""
    s = f"CAST({10 ** n} AS DOUBLE)"
    v = f"CAST(({x}) AS DOUBLE)"
    p = f"({v} * {s})"
    f = f"floor({p})"
    c = f"(CAST(134217729 AS DOUBLE) * {v})"
    hi = f"({c} - ({c} - {v}))"
    e = f"(({hi} * {s} - {p}) + ({v} - {hi}) * {s})"
    frac = f"({p} - {f})"
    half = "CAST(0.5 AS DOUBLE)"
    up = f"({frac} > {half} OR ({frac} = {half} AND ({e} > 0 OR ({e} = 0 AND abs({f}) % 2 = 1))))"
    q = f"((CASE WHEN {up} THEN {f} + 1 ELSE {f} END) / {s})"
    return f"(CASE WHEN {v} IS NULL THEN NULL WHEN {q} = 0 THEN {v} * 0.0 ELSE {q} END)"


def _avg(x: str) -> str:
    """Mean from a sum of values scaled by 10^9 as integers, divided once."""
    return f"(CAST(sum(CAST(round({x} * 1000000000.0) AS BIGINT)) AS DOUBLE) / (count({x}) * 1000000000.0))"


def _sum(x: str) -> str:
    """Sum of values scaled by 10^9 as integers, divided once."""
    return f"(CAST(sum(CAST(round({x} * 1000000000.0) AS BIGINT)) AS DOUBLE) / 1000000000.0)"


def _round_nz(x: str, n: int) -> str:
    """Round like Python, NULL where the unrounded value is NULL or exactly 0."""
    return f"(CASE WHEN ({x}) <> 0 THEN {_round(x, n)} END)"


def _utc(x: str) -> str:
    """YYYY-MM-DDTHH:MM:SS+HH:MM text to the UTC clock reading."""
    offset = (
        f"(CASE WHEN length({x}) >= 25 THEN (CASE substr({x}, 20, 1) WHEN '-' THEN -1 ELSE 1 END)"
        f" * (CAST(substr({x}, 21, 2) AS INTEGER) * 60 + CAST(substr({x}, 24, 2) AS INTEGER)) ELSE 0 END)"
    )
    return f"(try_strptime(substr({x}, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes({offset}))"


_HOURLY = (
    "HourlyDryBulbTemperature HourlyDewPointTemperature HourlyRelativeHumidity HourlyWindSpeed "
    "HourlyWindDirection HourlyWindGustSpeed HourlyPrecipitation HourlySkyConditions HourlyVisibility "
    "HourlyStationPressure HourlyAltimeterSetting HourlyWetBulbTemperature"
).split()
_KEPT = " OR ".join(f"coalesce({f} <> '', false)" for f in _HOURLY)

# Shared definitions: the cleaned base tables and both summaries.
BASE_CTES = f"""
WITH
records AS (
  SELECT page_id, received_at, d.period AS period_text, d.respondent AS respondent,
         d."respondent-name" AS respondent_name, d.fueltype AS fueltype, d."type-name" AS type_name,
         d.value AS value_text, d."value-units" AS value_units
  FROM (SELECT page_id, received_at, UNNEST(data) AS d FROM generation_pages)
),
typed_records AS (
  SELECT page_id, received_at, try_strptime(period_text, '%Y-%m-%dT%H') AS period, respondent, respondent_name,
         fueltype, type_name, {_num('value_text')} AS value, value_units
  FROM records
),
stations AS (
  SELECT station_code, region_code AS region, name, latitude, longitude
  FROM weather_stations WHERE region_code IN (SELECT code FROM grid_regions)
),
solar AS (
  SELECT respondent AS region, try_strptime(period_text, '%Y-%m-%dT%H') AS period,
         CAST(value_text AS DOUBLE) AS value_mwh
  FROM records
  WHERE fueltype = 'SUN' AND regexp_matches(value_text, '{_NUM_RE}')
    AND respondent IN (SELECT code FROM grid_regions)
),
kept_reports AS (SELECT * FROM weather_reports WHERE {_KEPT}),
clean_weather AS (
  SELECT STATION AS station_code,
         try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS observed_at,
         date_trunc('hour', try_strptime(DATE, '%Y-%m-%dT%H:%M:%S')) AS hour,
         {_num('HourlyDryBulbTemperature')} AS temperature,
         {_num('HourlyDewPointTemperature')} AS dew_point,
         {_num('HourlyRelativeHumidity')} AS humidity,
         {_num('HourlyWindSpeed')} AS wind_speed,
         {_num('HourlyWindGustSpeed')} AS wind_gust,
         {_num('HourlyPrecipitation')} AS precipitation,
         {_num('HourlyVisibility')} AS visibility,
         {_num('HourlyStationPressure')} AS pressure,
         HourlyWindDirection AS wind_direction
  FROM kept_reports
),
first_report AS (
  SELECT station_code, hour, min(observed_at) AS t0 FROM clean_weather WHERE hour IS NOT NULL GROUP BY ALL
),
first_direction AS (
  SELECT c.station_code, c.hour, min(c.wind_direction) AS wind_direction
  FROM clean_weather c JOIN first_report f
    ON c.station_code = f.station_code AND c.hour = f.hour AND c.observed_at = f.t0
  GROUP BY ALL
),
weather_hourly AS (
  SELECT m.*, d.wind_direction FROM (
    SELECT station_code, hour, {_avg("temperature")} AS temperature, {_avg("dew_point")} AS dew_point,
           {_avg("humidity")} AS humidity, {_avg("wind_speed")} AS wind_speed, {_avg("wind_gust")} AS wind_gust,
           coalesce({_sum("precipitation")}, 0.0) AS precipitation, {_avg("visibility")} AS visibility,
           {_avg("pressure")} AS pressure
    FROM clean_weather WHERE hour IS NOT NULL GROUP BY ALL) m
  LEFT JOIN first_direction d USING (station_code, hour)
),
region_weather AS (
  SELECT s.region, w.hour AS period, {_avg("w.temperature")} AS temperature, {_avg("w.humidity")} AS humidity,
         {_avg("w.wind_speed")} AS wind_speed, {_avg("w.visibility")} AS visibility, {_avg("w.pressure")} AS pressure
  FROM weather_hourly w JOIN stations s USING (station_code) GROUP BY ALL
),
aligned AS (
  SELECT so.region, so.period, so.value_mwh, rw.temperature, rw.humidity, rw.wind_speed, rw.visibility, rw.pressure
  FROM solar so LEFT JOIN region_weather rw ON so.region = rw.region AND so.period = rw.period
),
sun_parsed AS (
  SELECT region, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
         {_utc('results.sunrise')} AS sunrise, {_utc('results.sunset')} AS sunset,
         CAST(results.day_length AS INTEGER) AS day_length_seconds
  FROM sun_replies WHERE status = 'OK' AND results IS NOT NULL
),
sun AS (
  SELECT * FROM sun_parsed
  WHERE date IS NOT NULL AND sunrise IS NOT NULL AND sunset IS NOT NULL AND day_length_seconds IS NOT NULL
),
solar_days AS (
  SELECT region, CAST(period AS DATE) AS date, {_sum("value_mwh")} AS total_mwh, max(value_mwh) AS peak_mwh,
         count(*) AS solar_hours, {_avg("temperature")} AS avg_temperature, {_avg("humidity")} AS avg_humidity,
         {_avg("wind_speed")} AS avg_wind_speed, {_avg("visibility")} AS avg_visibility, {_avg("pressure")} AS avg_pressure
  FROM aligned WHERE period IS NOT NULL GROUP BY ALL
),
sun_days AS (
  SELECT region, date, min(day_length_seconds) AS day_length_seconds, min(sunrise) AS sunrise, min(sunset) AS sunset
  FROM sun GROUP BY ALL
),
daily_summary AS (
  SELECT d.region, d.date, d.total_mwh, d.peak_mwh, d.solar_hours, d.avg_temperature, d.avg_humidity,
         d.avg_wind_speed, d.avg_visibility, d.avg_pressure, s.day_length_seconds, s.sunrise, s.sunset
  FROM solar_days d LEFT JOIN sun_days s USING (region, date)
),
monthly_summary AS (
  SELECT region, CAST(date_trunc('month', date) AS DATE) AS month, {_sum("total_mwh")} AS total_mwh,
         {_avg("total_mwh")} AS avg_daily_mwh, max(peak_mwh) AS peak_mwh, {_avg("avg_temperature")} AS avg_temperature,
         {_avg("avg_humidity")} AS avg_humidity, {_avg("avg_wind_speed")} AS avg_wind_speed,
         {_avg("day_length_seconds")} AS avg_day_length_seconds, count(*) AS days_in_month
  FROM daily_summary GROUP BY ALL
)
"""


def _q(body: str) -> str:
    return BASE_CTES + body


READ_GENERATION_PAGES_SQL = _q(
    "SELECT page_id, received_at, period, respondent, respondent_name, fueltype, type_name, value, value_units "
    "FROM typed_records"
)

READ_SUN_RESPONSES_SQL = _q(
    "SELECT region, date, "
    + ", ".join(
        f"coalesce(CAST(results.{f} AS VARCHAR), '') AS {f}"
        for f in (
            "sunrise sunset solar_noon day_length civil_twilight_begin civil_twilight_end "
            "nautical_twilight_begin nautical_twilight_end astronomical_twilight_begin astronomical_twilight_end"
        ).split()
    )
    + " FROM sun_replies WHERE status = 'OK' AND results IS NOT NULL"
)

LOAD_REGIONS_SQL = _q("SELECT code, name FROM grid_regions")

LOAD_WEATHER_STATIONS_SQL = _q("SELECT * FROM stations")

SELECT_GENERATION_FEED_SQL = _q(
    "SELECT * FROM typed_records WHERE respondent IN ('QSV') AND fueltype = 'SUN' "
    "AND period BETWEEN TIMESTAMP '2026-02-01 00:00:00' AND TIMESTAMP '2026-02-14 23:00:00'"
)

SELECT_WEATHER_FEED_SQL = _q(
    "SELECT * FROM weather_reports WHERE STATION IN "
    "(SELECT station_code FROM weather_stations WHERE region_code = 'QSV') "
    "AND CAST(try_strptime(substr(DATE, 1, 10), '%Y-%m-%d') AS DATE) BETWEEN DATE '2026-02-01' AND DATE '2026-02-14'"
)

PRUNE_WEATHER_REPORTS_SQL = _q(
    "SELECT region, STATION, NAME, LATITUDE, LONGITUDE, try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS DATE, "
    + ", ".join(_HOURLY)
    + " FROM kept_reports"
)

CLEAN_SOLAR_SQL = _q("SELECT * FROM solar")

CLEAN_WEATHER_SQL = _q("SELECT * FROM clean_weather")

CLEAN_SUN_TIMES_SQL = _q("SELECT * FROM sun")

WEATHER_HOURLY_SQL = _q("SELECT * FROM weather_hourly")

ALIGN_SOLAR_WEATHER_SQL = _q("SELECT * FROM aligned")

DAILY_SUMMARY_SQL = _q("SELECT * FROM daily_summary")

MONTHLY_SUMMARY_SQL = _q("SELECT * FROM monthly_summary")

MONTHLY_GENERATION_ENTRY_SQL = _q(
    f"""SELECT region, month, {_round(_sum('total'), 1)} AS total_mwh, {_round(_avg('total'), 1)} AS avg_daily_mwh,
           {_round('max(peak)', 1)} AS peak_mwh, count(*) AS days_in_month
    FROM (SELECT region, CAST(period AS DATE) AS date, CAST(date_trunc('month', CAST(period AS DATE)) AS DATE) AS month,
                 {_sum('value_mwh')} AS total, max(value_mwh) AS peak
          FROM solar WHERE period IS NOT NULL GROUP BY ALL)
    GROUP BY region, month"""
)

_OVERVIEW = f"""{_round('coalesce(' + _sum('total_mwh') + ', 0.0)', 1)} AS total_mwh,
    {_round('coalesce(' + _avg('total_mwh') + ', 0.0)', 1)} AS avg_daily_mwh,
    {_round('coalesce(max(peak_mwh), 0.0)', 1)} AS peak_mwh,
    min(date) AS date_from, max(date) AS date_to, count(*) AS total_days,
    {_round('coalesce(' + _avg('avg_temperature') + ', 0.0)', 1)} AS avg_temperature,
    {_round('coalesce(' + _avg('day_length_seconds') + ' / 3600.0, 0.0)', 1)} AS avg_day_length_hours"""

OVERVIEW_REGION_SQL = _q(f"SELECT {_OVERVIEW} FROM daily_summary WHERE region = 'QSV'")

OVERVIEW_ALL_SQL = _q(f"SELECT {_OVERVIEW} FROM daily_summary")

OVERVIEW_BY_REGION_SQL = _q(f"SELECT region, {_OVERVIEW} FROM daily_summary GROUP BY region")

SOLAR_DAILY_SQL = _q(
    f"""SELECT region, date, {_round('total_mwh', 1)} AS total_mwh, {_round('peak_mwh', 1)} AS peak_mwh,
           {_round_nz('avg_temperature', 1)} AS avg_temperature, {_round_nz('avg_humidity', 1)} AS avg_humidity,
           {_round_nz('day_length_seconds / 3600.0', 2)} AS day_length_hours
    FROM daily_summary ORDER BY region, date"""
)

WEATHER_DAILY_SQL = _q(
    f"""SELECT region, date, {_round_nz('avg_temperature', 1)} AS temperature,
           {_round_nz('avg_humidity', 1)} AS humidity, {_round_nz('avg_wind_speed', 1)} AS wind_speed,
           {_round_nz('avg_visibility', 1)} AS visibility, {_round_nz('avg_pressure', 1)} AS pressure
    FROM daily_summary ORDER BY region, date"""
)

SOLAR_HOURLY_SQL = _q(
    f"""SELECT CAST(hour(period) AS INTEGER) AS hour, {_round('value_mwh', 1)} AS value_mwh,
           {_round_nz('temperature', 1)} AS temperature, {_round_nz('humidity', 1)} AS humidity,
           {_round_nz('wind_speed', 1)} AS wind_speed
    FROM aligned WHERE region = 'QSV' AND CAST(period AS DATE) = DATE '2026-02-10' ORDER BY hour"""
)

SUN_MARKERS_SQL = _q(
    """SELECT strftime(min(sunrise), '%H:%M') AS sunrise, strftime(min(sunset), '%H:%M') AS sunset,
           CAST(hour(min(sunrise)) AS INTEGER) AS sunrise_hour, CAST(hour(min(sunset)) AS INTEGER) AS sunset_hour
    FROM sun WHERE region = 'QSV' AND date = DATE '2026-02-10' HAVING count(*) > 0"""
)

SOLAR_MONTHLY_SQL = _q(
    f"""SELECT region, month, strftime(month, '%Y-%m') AS label, {_round('total_mwh', 1)} AS total_mwh,
           {_round('avg_daily_mwh', 1)} AS avg_daily_mwh, {_round('peak_mwh', 1)} AS peak_mwh,
           {_round_nz('avg_temperature', 1)} AS avg_temperature,
           {_round_nz('avg_day_length_seconds / 3600.0', 2)} AS avg_day_length_hours, days_in_month
    FROM monthly_summary ORDER BY region, month"""
)

SOLAR_COMPARISON_LONG_SQL = _q(
    f"""SELECT month, region, lower(region) AS prefix, {_round('total_mwh', 1)} AS total_mwh,
           {_round('avg_daily_mwh', 1)} AS avg_daily_mwh
    FROM monthly_summary ORDER BY month, region"""
)

COMPARISON_SUMMARY_SQL = _q(
    f"""
    , m AS (SELECT DISTINCT month FROM monthly_summary)
    , r AS (SELECT DISTINCT region FROM monthly_summary)
    , grid AS (
        SELECT r.region, m.month, coalesce({_round('ms.total_mwh', 1)}, 0.0) AS t
        FROM r CROSS JOIN m LEFT JOIN monthly_summary ms ON ms.region = r.region AND ms.month = m.month)
    , ranked AS (
        SELECT region, month, t, row_number() OVER (PARTITION BY region ORDER BY t DESC, month) AS rk FROM grid)
    SELECT g.region, {_sum('t')} AS total_mwh,
           CAST(floor({_sum('t')} / (SELECT count(*) FROM m) + 0.5) AS BIGINT) AS avg_monthly_mwh,
           (SELECT strftime(x.month, '%Y-%m') FROM ranked x WHERE x.region = g.region AND x.rk = 1) AS peak_month
    FROM grid g GROUP BY g.region"""
)

DAYLIGHT_SQL = _q(
    f"""SELECT s.region, s.date, strftime(s.sr, '%H:%M') AS sunrise, strftime(s.ss, '%H:%M') AS sunset,
           hour(s.sr) + minute(s.sr) / 60.0 AS sunrise_hr, hour(s.ss) + minute(s.ss) / 60.0 AS sunset_hr,
           {_round_nz('s.dls / 3600.0', 2)} AS day_length_hours, {_round_nz('d.total_mwh', 1)} AS total_mwh
    FROM (SELECT region, date, min(sunrise) AS sr, min(sunset) AS ss, min(day_length_seconds) AS dls
          FROM sun GROUP BY ALL) s
    LEFT JOIN daily_summary d USING (region, date)
    ORDER BY s.region, s.date"""
)


def _fit(x: str, by: str = "region") -> str:
    ok = "(count(*) > 2 AND min(x) < max(x) AND min(y) < max(y))"
    return f"""SELECT {by}, count(*) AS count,
           CASE WHEN {ok} THEN {_round('regr_r2(y, x)', 4)} END AS r_squared,
           CASE WHEN {ok} THEN {_round('regr_slope(y, x)', 4)} ELSE 0.0 END AS slope,
           CASE WHEN {ok} THEN {_round('regr_intercept(y, x)', 2)} ELSE 0.0 END AS intercept,
           min(x) AS x_min, max(x) AS x_max
    FROM (SELECT region, date, {x} AS x, total_mwh AS y FROM daily_summary WHERE {x} IS NOT NULL)
    GROUP BY {by}"""


WEATHER_CORRELATION_SQL = _q(
    f""", fits AS ({_fit('avg_temperature')})
    SELECT g.code AS region, 'temperature' AS metric, coalesce(f.count, 0) AS count, f.r_squared,
           coalesce(f.slope, 0.0) AS slope, coalesce(f.intercept, 0.0) AS intercept
    FROM grid_regions g LEFT JOIN fits f ON f.region = g.code"""
)

DAYLIGHT_CORRELATION_SQL = _q(
    f""", fits AS ({_fit('day_length_seconds / 3600.0')})
    SELECT g.code AS region, coalesce(f.count, 0) AS count, f.r_squared,
           coalesce(f.slope, 0.0) AS slope, coalesce(f.intercept, 0.0) AS intercept
    FROM grid_regions g LEFT JOIN fits f ON f.region = g.code"""
)

WEATHER_SCATTER_SQL = _q(
    f"""SELECT region, date, {_round('total_mwh', 1)} AS solar_mwh, {_round('avg_temperature', 2)} AS metric_value
    FROM daily_summary WHERE avg_temperature IS NOT NULL ORDER BY region, date"""
)

DAYLIGHT_SCATTER_SQL = _q(
    f"""SELECT region, date, {_round('total_mwh', 1)} AS solar_mwh,
           {_round('day_length_seconds / 3600.0', 2)} AS day_length_hours
    FROM daily_summary WHERE day_length_seconds IS NOT NULL ORDER BY region, date"""
)


def _trend(x: str) -> str:
    return f""", fits AS ({_fit(x)})
    SELECT region, 'min' AS point, {_round('x_min', 2)} AS x, slope * {_round('x_min', 2)} + intercept AS solar_mwh
    FROM fits
    UNION ALL
    SELECT region, 'max' AS point, {_round('x_max', 2)} AS x, slope * {_round('x_max', 2)} + intercept AS solar_mwh
    FROM fits"""


WEATHER_TRENDLINE_SQL = _q(_trend("avg_temperature"))

DAYLIGHT_TRENDLINE_SQL = _q(_trend("day_length_seconds / 3600.0"))

_METRIC_X = {
    "temperature": "avg_temperature",
    "humidity": "avg_humidity",
    "wind_speed": "avg_wind_speed",
    "visibility": "avg_visibility",
    "pressure": "avg_pressure",
    "day_length": "day_length_seconds / 3600.0",
}

CORRELATION_MATRIX_SQL = _q(
    ", fits AS ("
    + "\n    UNION ALL\n".join(
        f"SELECT '{name}' AS metric, * FROM ({_fit(x)})" for name, x in _METRIC_X.items()
    )
    + """)
    , metrics AS (SELECT unnest(['temperature', 'humidity', 'wind_speed', 'visibility', 'pressure', 'day_length']) AS metric)
    SELECT g.code AS region, m.metric, coalesce(f.count, 0) AS count, f.r_squared,
           coalesce(f.slope, 0.0) AS slope, coalesce(f.intercept, 0.0) AS intercept
    FROM grid_regions g CROSS JOIN metrics m LEFT JOIN fits f ON f.region = g.code AND f.metric = m.metric"""
)

TABLE_COUNTS_SQL = _q(
    """SELECT 'regions' AS "table", count(*) AS rows FROM grid_regions
    UNION ALL SELECT 'weather_stations', count(*) FROM stations
    UNION ALL SELECT 'solar_generation', count(*) FROM solar
    UNION ALL SELECT 'weather_hourly', count(*) FROM weather_hourly
    UNION ALL SELECT 'sunrise_sunset', count(*) FROM sun
    UNION ALL SELECT 'daily_summary', count(*) FROM daily_summary
    UNION ALL SELECT 'monthly_summary', count(*) FROM monthly_summary"""
)


def _dup(table: str, rule: str, src: str, key: str) -> str:
    return (
        f"SELECT '{table}', '{rule}', coalesce(sum(n), 0) FROM "
        f"(SELECT {key}, count(*) AS n FROM {src} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"
    )


CHECK_CONSTRAINTS_SQL = _q(
    f"""SELECT 'regions' AS "table", 'code_not_null' AS rule, count(*) FILTER (WHERE code IS NULL) AS violations FROM grid_regions
    UNION ALL SELECT 'regions', 'code_length', count(*) FILTER (WHERE length(code) > 10) FROM grid_regions
    UNION ALL SELECT 'regions', 'name_not_null', count(*) FILTER (WHERE name IS NULL) FROM grid_regions
    UNION ALL SELECT 'regions', 'name_length', count(*) FILTER (WHERE length(name) > 100) FROM grid_regions
    UNION ALL {_dup('regions', 'code_unique', 'grid_regions', 'code')}
    UNION ALL SELECT 'weather_stations', 'station_code_not_null', count(*) FILTER (WHERE station_code IS NULL) FROM weather_stations
    UNION ALL SELECT 'weather_stations', 'station_code_length', count(*) FILTER (WHERE length(station_code) > 20) FROM weather_stations
    UNION ALL SELECT 'weather_stations', 'name_not_null', count(*) FILTER (WHERE name IS NULL) FROM weather_stations
    UNION ALL SELECT 'weather_stations', 'name_length', count(*) FILTER (WHERE length(name) > 100) FROM weather_stations
    UNION ALL SELECT 'weather_stations', 'position_not_null', count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) FROM weather_stations
    UNION ALL {_dup('weather_stations', 'station_code_unique', 'weather_stations', 'station_code')}
    UNION ALL SELECT 'weather_stations', 'region_exists', count(*) FROM weather_stations
        WHERE region_code IS NULL OR region_code NOT IN (SELECT code FROM grid_regions WHERE code IS NOT NULL)
    UNION ALL SELECT 'solar_generation', 'period_not_null', count(*) FILTER (WHERE period IS NULL) FROM solar
    UNION ALL SELECT 'solar_generation', 'value_not_null', count(*) FILTER (WHERE value_mwh IS NULL) FROM solar
    UNION ALL SELECT 'solar_generation', 'region_exists', count(*) FROM solar
        WHERE region IS NULL OR region NOT IN (SELECT code FROM grid_regions WHERE code IS NOT NULL)
    UNION ALL SELECT 'weather_hourly', 'hour_not_null', count(*) FILTER (WHERE hour IS NULL) FROM weather_hourly
    UNION ALL SELECT 'weather_hourly', 'wind_direction_length', count(*) FILTER (WHERE length(wind_direction) > 10) FROM weather_hourly
    UNION ALL SELECT 'weather_hourly', 'station_exists', count(*) FROM weather_hourly
        WHERE station_code IS NULL OR station_code NOT IN (SELECT station_code FROM weather_stations WHERE station_code IS NOT NULL)
    UNION ALL SELECT 'sunrise_sunset', 'values_not_null',
        count(*) FILTER (WHERE date IS NULL OR sunrise IS NULL OR sunset IS NULL OR day_length_seconds IS NULL) FROM sun
    UNION ALL SELECT 'sunrise_sunset', 'region_exists', count(*) FROM sun
        WHERE region IS NULL OR region NOT IN (SELECT code FROM grid_regions WHERE code IS NOT NULL)"""
)

MISSING_SUN_DAYS_SQL = _q(
    """SELECT g.code AS region, CAST(d.date AS DATE) AS date
    FROM grid_regions g,
         (SELECT unnest(generate_series((SELECT min(date) FROM sun), (SELECT max(date) FROM sun), INTERVAL 1 DAY)) AS date) d
    WHERE NOT EXISTS (SELECT 1 FROM sun s WHERE s.region = g.code AND s.date = CAST(d.date AS DATE))"""
)

MISSING_GENERATION_HOURS_SQL = _q(
    """SELECT g.code AS region, h.hour
    FROM grid_regions g,
         (SELECT unnest(generate_series((SELECT min(period) FROM solar), (SELECT max(period) FROM solar),
                                        INTERVAL 1 HOUR)) AS hour) h
    WHERE NOT EXISTS (SELECT 1 FROM solar s WHERE s.region = g.code AND s.period = h.hour)"""
)

GENERATION_PROFILE_SQL = _q(
    f"""SELECT respondent, respondent_name, count(value) AS value_count, {_sum('value')} AS value_sum,
           {_avg('value')} AS value_mean,
           (SELECT min(period) FROM typed_records WHERE fueltype = 'SUN') AS first_period,
           (SELECT max(period) FROM typed_records WHERE fueltype = 'SUN') AS last_period
    FROM typed_records WHERE fueltype = 'SUN' GROUP BY respondent, respondent_name"""
)

WEATHER_PROFILE_SQL = _q(
    f"""SELECT region, count(*) AS raw_rows, count(*) FILTER (WHERE {_KEPT}) AS kept_rows,
           min(CASE WHEN {_KEPT} THEN try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') END) AS first_kept,
           max(CASE WHEN {_KEPT} THEN try_strptime(DATE, '%Y-%m-%dT%H:%M:%S') END) AS last_kept
    FROM weather_reports GROUP BY region"""
)

REJECTED_GENERATION_ROWS_SQL = _q(
    f"""SELECT page_id, period_text AS period, respondent, value_text AS value,
           CASE WHEN respondent IS NULL OR respondent NOT IN (SELECT code FROM grid_regions WHERE code IS NOT NULL)
                THEN 'unknown_respondent' ELSE 'non_numeric_value' END AS reason
    FROM records
    WHERE fueltype = 'SUN' AND (
        respondent IS NULL OR respondent NOT IN (SELECT code FROM grid_regions WHERE code IS NOT NULL)
        OR NOT coalesce(regexp_matches(value_text, '{_NUM_RE}'), false))"""
)

_FIELDS8 = (
    "HourlyDryBulbTemperature HourlyDewPointTemperature HourlyRelativeHumidity HourlyWindSpeed "
    "HourlyWindGustSpeed HourlyPrecipitation HourlyVisibility HourlyStationPressure"
).split()

WEATHER_FLAG_COUNTS_SQL = _q(
    "\nUNION ALL\n".join(
        f"""SELECT STATION AS station_code, '{f}' AS field,
               count(*) FILTER (WHERE {f} IS NOT NULL AND {f} <> '') AS present,
               count(*) FILTER (WHERE {f} IS NOT NULL AND {f} <> '' AND NOT regexp_matches({f}, '{_NUM_RE}')) AS flagged
        FROM weather_reports GROUP BY STATION"""
        for f in _FIELDS8
    )
)

DUPLICATE_GENERATION_ROWS_SQL = _q(
    """SELECT respondent, fueltype, period, count(*) AS records, count(DISTINCT page_id) AS pages,
           count(DISTINCT value) AS distinct_values
    FROM typed_records GROUP BY respondent, fueltype, period HAVING count(*) > 1"""
)

LATEST_GENERATION_VALUES_SQL = _q(
    """, latest AS (
        SELECT respondent, fueltype, period, page_id, received_at,
               row_number() OVER (PARTITION BY respondent, fueltype, period
                                  ORDER BY received_at DESC, page_id DESC) AS rk
        FROM (SELECT DISTINCT respondent, fueltype, period, page_id, received_at FROM typed_records))
    SELECT l.respondent, l.fueltype, l.period,
           (SELECT max(t.value) FROM typed_records t
             WHERE t.page_id = l.page_id AND t.respondent IS NOT DISTINCT FROM l.respondent
               AND t.fueltype IS NOT DISTINCT FROM l.fueltype AND t.period IS NOT DISTINCT FROM l.period) AS value,
           l.received_at, l.page_id
    FROM latest l WHERE rk = 1"""
)

SUMMARY_COMPLETENESS_SQL = _q(
    """SELECT region, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
           count(*) FILTER (WHERE avg_temperature IS NULL) AS days_without_temperature,
           count(*) FILTER (WHERE day_length_seconds IS NULL) AS days_without_sun,
           count(*) FILTER (WHERE total_mwh = 0) AS days_zero_generation
    FROM daily_summary GROUP BY ALL"""
)

HOURLY_GENERATION_PROFILE_SQL = _q(
    f"""SELECT region, CAST(date_trunc('month', period) AS DATE) AS month, CAST(hour(period) AS INTEGER) AS hour,
           count(*) AS records, {_round(_avg('value_mwh'), 1)} AS mean_mwh, max(value_mwh) AS peak_mwh
    FROM solar WHERE period IS NOT NULL GROUP BY ALL ORDER BY region, month, hour"""
)

STATION_HOUR_COVERAGE_SQL = _q(
    f"""SELECT region, station_code, month, hours_reported, hours_in_month,
           {_round("hours_reported / CAST(hours_in_month AS DOUBLE)", 4)} AS coverage
    FROM (WITH found AS (SELECT w.station_code, CAST(date_trunc('month', w.hour) AS DATE) AS month, count(*) AS n
                         FROM weather_hourly w SEMI JOIN stations s USING (station_code) GROUP BY ALL),
               months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM found)
          SELECT s.region, s.station_code, m.month, coalesce(f.n, 0) AS hours_reported,
                 CAST(day(last_day(m.month)) * 24 AS BIGINT) AS hours_in_month
          FROM stations s CROSS JOIN months m LEFT JOIN found f ON f.station_code = s.station_code AND f.month = m.month)"""
)

STAGE_GENERATION_FEED_SQL = _q(
    "SELECT period, respondent, respondent_name, fueltype, type_name, value, value_units FROM typed_records "
    "WHERE fueltype = 'SUN' AND respondent IN (SELECT code FROM grid_regions)"
)

EXPORT_DAILY_RECORDS_SQL = _q(
    f"""SELECT region, CAST(date AS VARCHAR) AS date, {_round('total_mwh', 1)} AS total_mwh,
           {_round('peak_mwh', 1)} AS peak_mwh, {_round_nz('avg_temperature', 1)} AS avg_temperature,
           {_round_nz('avg_humidity', 1)} AS avg_humidity, {_round_nz('day_length_seconds / 3600.0', 2)} AS day_length_hours
    FROM daily_summary"""
)
