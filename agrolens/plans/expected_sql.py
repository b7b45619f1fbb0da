"""SQL (DuckDB dialect) stating what each exact job returns.

Each constant is a self-contained query over the lake's tables registered as
views under their own names. They are written for clarity, not speed (scene
matching is a plain nested-loop join), and serve as independent statements
of each job's result for tests at small scale. Timestamps are compared in
UTC.
"""

from __future__ import annotations

from agrolens.functions.geo import AREA_RADIUS_M, EARTH_RADIUS_M


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"(2 * {EARTH_RADIUS_M} * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat2})) * cos(radians({lat1})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"
    )


_R = AREA_RADIUS_M

# Latest entry per exact farm name.
_REGISTRY = """registry AS (
  SELECT name, ordinal, lat, lon FROM (
    SELECT name, ordinal, lat, lon,
           row_number() OVER (PARTITION BY name ORDER BY ordinal DESC) AS rn
    FROM farm_sites) r
  WHERE rn = 1)"""

# Farms with coordinates, named as cities.
_FARMS = _REGISTRY + """,
farms AS (SELECT name AS city, lat, lon FROM registry WHERE lat IS NOT NULL AND lon IS NOT NULL)"""

_NEAR_LAT = "greatest(s.min_lat, least(s.max_lat, f.lat))"
_NEAR_LON = "greatest(s.min_lon, least(s.max_lon, f.lon))"

# Every scene meeting a farm's area, no date filter.
_MATCHES = _FARMS + f""",
matches AS (
  SELECT f.city, f.lat, f.lon, s.scene_id, s.acquired_at AT TIME ZONE 'UTC' AS acquired_at, s.cloud_cover
  FROM scenes s JOIN farms f
    ON {_hav(_NEAR_LAT, _NEAR_LON, 'f.lat', 'f.lon')} <= {_R})"""


def _kept(periods, cap) -> str:
    cond = " OR ".join(
        f"(acquired_at >= TIMESTAMP '{a} 00:00:00' AND acquired_at < TIMESTAMP '{b} 00:00:00')" for a, b in periods
    )
    return f""",
kept AS (
  SELECT * FROM (
    SELECT m.*, year(acquired_at) AS year,
           row_number() OVER (PARTITION BY city, year(acquired_at) ORDER BY acquired_at, scene_id) AS rn
    FROM matches m WHERE {cond}) k
  WHERE rn <= {cap})"""


_NDVI_KEPT = _MATCHES + _kept([("2023-01-01", "2023-12-31"), ("2024-01-01", "2024-12-31")], 500)
_CLOUD_KEPT = _MATCHES + _kept([("2024-01-01", "2024-12-31")], 300)

_NDVI_EXPR = ("CASE WHEN b4 IS NOT NULL AND b8 IS NOT NULL AND b4 >= 0 AND b8 >= 0 AND b4 + b8 > 0 "
              "THEN (CAST(b8 AS DOUBLE) - b4) / (b8 + b4) END")


def _stats(source: str) -> str:
    return f""",
px AS (
  SELECT DISTINCT k.city, p.scene_id, p.lat, p.lon, p.b4, p.b8
  FROM pixels p JOIN {source} k ON k.scene_id = p.scene_id
  WHERE {_hav('p.lat', 'p.lon', 'k.lat', 'k.lon')} <= {_R}),
stats AS (
  SELECT city, scene_id, count(*) AS area_pixels, count(ndvi) AS valid_pixels,
         min(ndvi) AS ndvi_min, max(ndvi) AS ndvi_max, avg(ndvi) AS ndvi_mean
  FROM (SELECT *, {_NDVI_EXPR} AS ndvi FROM px) v GROUP BY city, scene_id)"""


# The NDVI scene series with default parameters, as CTE `series`.
_SERIES = _NDVI_KEPT + _stats("kept") + """,
series AS (
  SELECT k.city, k.scene_id, strftime(k.acquired_at, '%Y-%m-%d') AS date, s.ndvi_mean,
         coalesce(s.valid_pixels, 0) AS pixel_count
  FROM kept k LEFT JOIN stats s ON s.city = k.city AND s.scene_id = k.scene_id)"""

_HOUR_OK = ("(regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') "
            "AND try_strptime(\"timestamp\", '%Y-%m-%dT%H:%M') IS NOT NULL)")
_HOUR = f"CASE WHEN {_HOUR_OK} THEN try_strptime(\"timestamp\", '%Y-%m-%dT%H:%M') END"

# Valid hourly records, exact repeats once, with the parsed hour.
_VALID_HOURLY = f"""vh AS (
  SELECT DISTINCT city, "timestamp", temperature, humidity, wind_speed, precipitation, {_HOUR} AS hour
  FROM hourly_records WHERE {_HOUR_OK})"""


def _day(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT', 'INTEGER')"


def _num(path: str) -> str:
    return f"CASE WHEN json_type(jbody, '{path}') IN {_NUM} THEN CAST(json_extract(jbody, '{path}') AS DOUBLE) END"


# Current calls, parsed, with usable and accepted flags.
_CALLS = f"""calls AS (
  SELECT reading_id, city, req_lat, req_lon, requested_at AT TIME ZONE 'UTC' AS requested_at, status, body,
         dt, temp_c, humidity_pct, pressure_hPa, wind_speed_m_s, usable,
         usable AND coalesce(status BETWEEN 200 AND 299, false) AS accepted
  FROM (
    SELECT *,
      CASE WHEN obj THEN {_num('$.dt')} END AS dt,
      CASE WHEN obj THEN {_num('$.main.temp')} END AS temp_c,
      CASE WHEN obj THEN {_num('$.main.humidity')} END AS humidity_pct,
      CASE WHEN obj THEN {_num('$.main.pressure')} END AS pressure_hPa,
      CASE WHEN obj THEN {_num('$.wind.speed')} END AS wind_speed_m_s,
      coalesce(obj AND json_type(jbody, '$.dt') IN {_NUM} AND json_type(jbody, '$.main') = 'OBJECT', false)
        AS usable
    FROM (SELECT *, coalesce(json_type(jbody) = 'OBJECT', false) AS obj
          FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM SOURCE_CALLS) j) v) c)"""


def _calls(source: str = "current_readings") -> str:
    return _CALLS.replace("SOURCE_CALLS", source)


_ARCHIVE_SHAPE = ('{"latitude":"DOUBLE","longitude":"DOUBLE","timezone":"VARCHAR","elevation":"DOUBLE",'
                  '"hourly":{"time":["VARCHAR"],"temperature_2m":["DOUBLE"],"relative_humidity_2m":["DOUBLE"],'
                  '"rain":["DOUBLE"],"wind_speed_10m":["DOUBLE"],"precipitation":["DOUBLE"]}}')

# Every landing, parsed, with validity for hourly records and its verdict.
_LANDINGS = f"""lp AS (
  SELECT *,
    coalesce(is_object AND doc.hourly.time IS NOT NULL
      AND doc.hourly.temperature_2m IS NOT NULL AND len(doc.hourly.temperature_2m) >= len(doc.hourly.time)
      AND doc.hourly.relative_humidity_2m IS NOT NULL
      AND len(doc.hourly.relative_humidity_2m) >= len(doc.hourly.time)
      AND doc.hourly.wind_speed_10m IS NOT NULL AND len(doc.hourly.wind_speed_10m) >= len(doc.hourly.time)
      AND doc.hourly.precipitation IS NOT NULL AND len(doc.hourly.precipitation) >= len(doc.hourly.time),
      false) AS valid,
    row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, landing_id DESC) = 1 AS latest
  FROM (
    SELECT landing_id, path, landed_at AT TIME ZONE 'UTC' AS landed_at,
           regexp_extract(path, '^/data/raw/weather/([^/]+)/', 1) AS city,
           coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS is_object,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                THEN json_transform(body, '{_ARCHIVE_SHAPE}') END AS doc
    FROM weather_landing) l)"""

# Hourly rows of landings: CTE `lr` from CTE `lsrc` (landings to flatten).
_LANDING_ROWS = """lr AS (
  SELECT landing_id, landed_at, city, doc.hourly.time[i + 1] AS "timestamp",
         doc.hourly.temperature_2m[i + 1] AS temperature, doc.hourly.relative_humidity_2m[i + 1] AS humidity,
         doc.hourly.wind_speed_10m[i + 1] AS wind_speed, doc.hourly.precipitation[i + 1] AS precipitation
  FROM (SELECT *, unnest(range(len(doc.hourly.time))) AS i FROM lsrc WHERE doc.hourly.time IS NOT NULL) x)"""

_COLLECTION_SHAPE = ('{"features":[{"id":"VARCHAR","city":"VARCHAR",'
                     '"properties":{"city":"VARCHAR","date":"VARCHAR","ndvi_mean":"DOUBLE"}}]}')

# Export documents, parsed; CTE `ed`. `latest` marks the document in force per path.
_EXPORTS = f"""ed AS (
  SELECT doc_id, path, parses, CASE WHEN parses THEN json_transform(body, '{_COLLECTION_SHAPE}') END AS doc,
         row_number() OVER (PARTITION BY path ORDER BY exported_at DESC, doc_id DESC) = 1 AS latest
  FROM (SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS parses
        FROM ndvi_exports) e),
ef AS (
  SELECT doc_id, latest, CAST(i AS INTEGER) AS position, doc.features[i + 1] AS f
  FROM (SELECT *, unnest(range(len(doc.features))) AS i FROM ed WHERE parses AND doc.features IS NOT NULL) x),
feats AS (
  SELECT doc_id, latest, position, f.id AS feature_id, coalesce(f.city, f.properties.city) AS city,
         {_day('f.properties.date')} AS date, f.properties.ndvi_mean AS ndvi_mean
  FROM ef)"""

_WEATHER_DAY = f"""wx AS (
  SELECT city, CAST({_HOUR} AS DATE) AS date, temperature, humidity, wind_speed, precipitation
  FROM hourly_records)"""

_DAILY_WEATHER = _VALID_HOURLY + """,
dw AS (
  SELECT city, CAST(hour AS DATE) AS date, count(*) AS hours, avg(temperature) AS temperature_mean,
         avg(humidity) AS humidity_mean, avg(wind_speed) AS wind_speed_mean, sum(precipitation) AS precipitation_sum
  FROM vh GROUP BY 1, 2)"""

_IMAGES = """acc AS (
  SELECT * FROM image_files
  WHERE (source = 'wms' AND status = 200)
     OR (source = 'local' AND suffix(filename, '.tif') AND NOT contains(filename, '/'))),
landed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city, filename ORDER BY fetched_at DESC, file_id DESC) AS rn
    FROM acc) a
  WHERE rn = 1)"""

# --- farms and requests -------------------------------------------------------------------------

SITE_REGISTRY = f"WITH {_REGISTRY} SELECT name, ordinal, lat, lon FROM registry"

SITE_MOVES = f"""
WITH g AS (
  SELECT name, count(*) AS entries,
         min(ordinal) AS o_first, max(ordinal) AS o_last
  FROM farm_sites GROUP BY name HAVING count(*) >= 2)
SELECT g.name, g.entries, a.lat AS first_lat, a.lon AS first_lon, b.lat AS last_lat, b.lon AS last_lon,
       {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS moved_m
FROM g JOIN farm_sites a ON a.name = g.name AND a.ordinal = g.o_first
       JOIN farm_sites b ON b.name = g.name AND b.ordinal = g.o_last"""

CURRENT_WEATHER_REQUESTS = f"""
WITH {_FARMS}
SELECT city, lat, lon,
       'https://current.example/data/2.5/weather?lat=' || printf('%.4f', lat) || '&lon=' || printf('%.4f', lon)
       || '&units=metric' AS url
FROM farms"""

WEATHER_ARCHIVE_REQUESTS = f"""
WITH {_FARMS},
periods AS (SELECT * FROM (VALUES (DATE '2023-01-01', DATE '2023-12-31'), (DATE '2024-01-01', DATE '2024-12-31'))
            p(start_date, end_date))
SELECT city, lat, lon, start_date, end_date,
       'https://archive.example/v1/archive?latitude=' || printf('%.4f', lat) || '&longitude=' || printf('%.4f', lon)
       || '&start_date=' || strftime(start_date, '%Y-%m-%d') || '&end_date=' || strftime(end_date, '%Y-%m-%d')
       || '&hourly=temperature_2m,relative_humidity_2m,rain,wind_speed_10m,precipitation&timezone=UTC' AS url,
       city || '/' || city || '_weather_' || strftime(start_date, '%Y-%m-%d') || '_'
       || strftime(end_date, '%Y-%m-%d') || '.json' AS path
FROM farms, periods"""

TILE_REQUESTS = f"""
WITH {_FARMS},
t AS (
  SELECT city, lat, lon,
         CASE WHEN lon >= -180 AND lon < 180 AND abs(lat) <= 85.0511
              THEN CAST(floor((lon + 180) / 360 * 4096) AS BIGINT) END AS x,
         CASE WHEN lon >= -180 AND lon < 180 AND abs(lat) <= 85.0511
              THEN CAST(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 4096) AS BIGINT) END AS y
  FROM farms)
SELECT city, x, y,
       x * (2 * pi() * 6378137 / 4096) - 2 * pi() * 6378137 / 2 AS min_x,
       2 * pi() * 6378137 / 2 - y * (2 * pi() * 6378137 / 4096) - 2 * pi() * 6378137 / 4096 AS min_y,
       x * (2 * pi() * 6378137 / 4096) - 2 * pi() * 6378137 / 2 + 2 * pi() * 6378137 / 4096 AS max_x,
       2 * pi() * 6378137 / 2 - y * (2 * pi() * 6378137 / 4096) AS max_y,
       city || '_satellite_' || CAST(lat AS VARCHAR) || '_' || CAST(lon AS VARCHAR) || '.jpg' AS filename
FROM t"""

UNKNOWN_CITY_NAMES = """
SELECT 'hourly_records' AS source, city, count(*) AS rows FROM hourly_records h
WHERE NOT EXISTS (SELECT 1 FROM farm_sites s WHERE s.name = h.city) GROUP BY city
UNION ALL
SELECT 'current_readings' AS source, city, count(*) AS rows FROM current_readings c
WHERE NOT EXISTS (SELECT 1 FROM farm_sites s WHERE s.name = c.city) GROUP BY city"""

ROUTE_FETCH_OUTCOMES = """
SELECT 'current' AS source, reading_id AS fetch_id, status,
       CASE WHEN status IS NOT NULL AND status < 400 THEN 'keep' ELSE 'skip' END AS action
FROM current_readings
UNION ALL
SELECT 'image' AS source, file_id AS fetch_id, status,
       CASE WHEN status IS NULL THEN 'abort' WHEN status = 200 THEN 'keep' ELSE 'skip' END AS action
FROM image_files WHERE source = 'wms'"""

FARM_DATA_COVERAGE = f"""
WITH {_MATCHES},
names AS (SELECT DISTINCT name FROM farm_sites)
SELECT n.name,
  (SELECT count(*) FROM hourly_records h WHERE h.city = n.name) AS hourly_rows,
  (SELECT count(DISTINCT path) FROM weather_landing w
    WHERE regexp_extract(path, '^/data/raw/weather/([^/]+)/', 1) = n.name) AS landed_periods,
  (SELECT count(*) FROM current_readings c WHERE c.city = n.name AND c.status BETWEEN 200 AND 299) AS accepted_calls,
  (SELECT count(*) FROM image_files i WHERE i.city = n.name AND i.status = 200) AS images,
  (SELECT count(*) FROM matches m WHERE m.city = n.name) AS matched_scenes
FROM names n"""

# --- scenes and pixels ----------------------------------------------------------------------------

SCENE_FARM_MATCHES = f"WITH {_MATCHES} SELECT city, scene_id, acquired_at, cloud_cover FROM matches"

CLIPPED_PIXELS = f"""
WITH {_MATCHES}
SELECT m.city, p.scene_id, p.lat, p.lon, p.b4, p.b8
FROM pixels p JOIN matches m ON m.scene_id = p.scene_id
WHERE {_hav('p.lat', 'p.lon', 'm.lat', 'm.lon')} <= {_R}"""

ZONAL_PIXEL_STATS = f"""
WITH {_MATCHES}{_stats('matches')}
SELECT m.city, m.scene_id, coalesce(s.area_pixels, 0) AS area_pixels, coalesce(s.valid_pixels, 0) AS valid_pixels,
       s.ndvi_min, s.ndvi_max, s.ndvi_mean
FROM matches m LEFT JOIN stats s ON s.city = m.city AND s.scene_id = m.scene_id"""

NDVI_SCENE_SERIES = f"WITH {_SERIES} SELECT city, scene_id, date, ndvi_mean, pixel_count FROM series"

CLOUD_COVER_SERIES = f"""
WITH {_CLOUD_KEPT}
SELECT city, scene_id, strftime(acquired_at, '%Y-%m-%d') AS date, cloud_cover FROM kept"""

SCENE_MATCH_COUNTS = f"""
WITH {_MATCHES}
SELECT city, CAST(year(acquired_at) AS INTEGER) AS year, count(*) AS matched, least(count(*), 500) AS kept,
       CAST(min(acquired_at) AS DATE) AS first_day, CAST(max(acquired_at) AS DATE) AS last_day
FROM matches
WHERE (acquired_at >= TIMESTAMP '2023-01-01' AND acquired_at < TIMESTAMP '2023-12-31')
   OR (acquired_at >= TIMESTAMP '2024-01-01' AND acquired_at < TIMESTAMP '2024-12-31')
GROUP BY 1, 2"""

CLOUD_FILTERED_NDVI = f"""
WITH {_SERIES}
SELECT s.city, s.scene_id, s.date, s.ndvi_mean, c.cloud_cover
FROM series s JOIN scenes c ON c.scene_id = s.scene_id
WHERE c.cloud_cover IS NOT NULL AND c.cloud_cover <= 20"""

MONTHLY_NDVI_BY_CITY = f"""
WITH {_SERIES}
SELECT city, substr(date, 1, 7) AS month, count(*) AS scenes, count(ndvi_mean) AS scenes_with_value,
       avg(ndvi_mean) AS ndvi_mean
FROM series GROUP BY 1, 2"""

NDVI_MONTHLY_ANOMALY = f"""
WITH {_SERIES},
s AS (SELECT *, CAST(substr(date, 6, 2) AS INTEGER) AS m FROM series WHERE ndvi_mean IS NOT NULL),
c AS (SELECT city, m, avg(ndvi_mean) AS climatology FROM s GROUP BY 1, 2)
SELECT s.city, s.scene_id, s.date, s.ndvi_mean, c.climatology, s.ndvi_mean - c.climatology AS anomaly
FROM s JOIN c ON c.city = s.city AND c.m = s.m"""

PEAK_NDVI_BY_CITY_YEAR = f"""
WITH {_SERIES},
s AS (SELECT *, CAST(substr(date, 1, 4) AS INTEGER) AS year FROM series WHERE ndvi_mean IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY city, year ORDER BY ndvi_mean DESC, date, scene_id) AS rn,
             count(*) OVER (PARTITION BY city, year) AS scenes FROM s)
SELECT city, year, scene_id, CAST(date AS DATE) AS peak_date, ndvi_mean AS peak_ndvi, scenes FROM r WHERE rn = 1"""

MONTHLY_CLOUD_BY_CITY = f"""
WITH {_CLOUD_KEPT}
SELECT city, strftime(acquired_at, '%Y-%m') AS month, count(*) AS scenes, avg(cloud_cover) AS cloud_mean,
       count(*) FILTER (WHERE cloud_cover <= 20) / nullif(count(cloud_cover), 0) AS clear_share
FROM kept GROUP BY 1, 2"""

LATE_SCENE_REPORT = """
SELECT tile_code, strftime(acquired_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS scenes,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(acquired_at) > CAST(72 AS BIGINT) * 3600000000) AS late,
       max((epoch_us(ingested_at) - epoch_us(acquired_at)) / 3.6e9) AS max_delay_hours
FROM scenes GROUP BY 1, 2"""

# --- feature table ----------------------------------------------------------------------------------

FEATURE_TABLE_BUILD = f"""
WITH {_EXPORTS}, {_WEATHER_DAY}
SELECT n.city, n.date, n.ndvi_mean, w.temperature, w.humidity, w.wind_speed, w.precipitation
FROM feats n JOIN wx w ON w.city = n.city AND w.date = n.date
WHERE n.latest"""

FEATURE_TABLE_FROM_PIXELS = f"""
WITH {_SERIES}, {_WEATHER_DAY}
SELECT n.city, CAST(n.date AS DATE) AS date, n.ndvi_mean, w.temperature, w.humidity, w.wind_speed, w.precipitation
FROM series n JOIN wx w ON w.city = n.city AND w.date = CAST(n.date AS DATE)"""

FEATURE_TABLE_DAILY = f"""
WITH {_EXPORTS}, {_DAILY_WEATHER},
nd AS (SELECT city, date, count(*) AS scenes, avg(ndvi_mean) AS ndvi_mean FROM feats
       WHERE latest AND date IS NOT NULL GROUP BY 1, 2)
SELECT nd.city, nd.date, nd.scenes, nd.ndvi_mean, dw.hours, dw.temperature_mean, dw.humidity_mean,
       dw.wind_speed_mean, dw.precipitation_sum
FROM nd JOIN dw ON dw.city = nd.city AND dw.date = nd.date"""

NDVI_DAILY_WEATHER = f"""
WITH {_SERIES}, {_DAILY_WEATHER},
nd AS (SELECT city, CAST(date AS DATE) AS date, count(*) AS scenes, avg(ndvi_mean) AS ndvi_mean
       FROM series GROUP BY 1, 2)
SELECT nd.city, nd.date, nd.scenes, nd.ndvi_mean, dw.hours, dw.temperature_mean, dw.humidity_mean,
       dw.wind_speed_mean, dw.precipitation_sum
FROM nd JOIN dw ON dw.city = nd.city AND dw.date = nd.date"""

CITY_YEAR_SUMMARY = f"""
WITH {_SERIES}, {_VALID_HOURLY},
nd AS (SELECT city, CAST(substr(date, 1, 4) AS INTEGER) AS year, count(ndvi_mean) AS scenes,
              avg(ndvi_mean) AS ndvi_mean FROM series GROUP BY 1, 2),
wy AS (SELECT city, CAST(year(hour) AS INTEGER) AS year, count(*) AS hours, avg(temperature) AS temperature_mean,
              sum(precipitation) AS precipitation_sum FROM vh GROUP BY 1, 2)
SELECT coalesce(nd.city, wy.city) AS city, coalesce(nd.year, wy.year) AS year, coalesce(nd.scenes, 0) AS scenes,
       nd.ndvi_mean, coalesce(wy.hours, 0) AS hours, wy.temperature_mean, wy.precipitation_sum
FROM nd FULL OUTER JOIN wy ON wy.city = nd.city AND wy.year = nd.year"""

NDVI_EXPORT_FEATURES = f"""
WITH {_EXPORTS}
SELECT doc_id, position, feature_id, city, date, ndvi_mean FROM feats"""

NDVI_EXPORT_RECONCILIATION = f"""
WITH {_EXPORTS}, {_SERIES},
ex AS (SELECT city, date, avg(ndvi_mean) AS exported_mean FROM feats WHERE latest AND date IS NOT NULL
       GROUP BY 1, 2),
co AS (SELECT city, CAST(date AS DATE) AS date, avg(ndvi_mean) AS computed_mean FROM series GROUP BY 1, 2)
SELECT ex.city, ex.date, ex.exported_mean, co.computed_mean, ex.exported_mean - co.computed_mean AS difference
FROM ex JOIN co ON co.city = ex.city AND co.date = ex.date
WHERE ex.exported_mean IS NOT NULL AND co.computed_mean IS NOT NULL"""

# --- hourly records and daily extremes ------------------------------------------------------------

DAILY_WEATHER_FROM_HOURLY = f"""
WITH {_VALID_HOURLY}
SELECT city, CAST(hour AS DATE) AS date, count(*) AS hours, avg(temperature) AS temp_mean,
       min(temperature) AS temp_min, max(temperature) AS temp_max, avg(humidity) AS humidity_mean,
       max(wind_speed) AS wind_max, sum(precipitation) AS precipitation_sum
FROM vh GROUP BY 1, 2"""

MONTHLY_WEATHER_BY_CITY = f"""
WITH {_VALID_HOURLY}
SELECT city, strftime(hour, '%Y-%m') AS month, count(*) AS hours, avg(temperature) AS temperature_mean,
       avg(humidity) AS humidity_mean, sum(precipitation) AS precipitation_sum,
       count(*) FILTER (WHERE precipitation > 0) AS wet_hours
FROM vh GROUP BY 1, 2"""

DUPLICATE_HOURLY_KEYS = """
WITH v AS (SELECT city, "timestamp", temperature, humidity, wind_speed, precipitation, count(*) AS n
           FROM hourly_records GROUP BY ALL)
SELECT city, "timestamp", sum(n) AS rows, count(*) AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY 1, 2 HAVING sum(n) > 1"""

HOURLY_QUARANTINE = f"""
SELECT city, "timestamp", temperature, humidity, wind_speed, precipitation,
       CASE WHEN NOT {_HOUR_OK} OR "timestamp" IS NULL THEN 'bad_timestamp' ELSE 'no_measure' END AS reason
FROM hourly_records
WHERE NOT coalesce({_HOUR_OK}, false)
   OR (temperature IS NULL AND humidity IS NULL AND wind_speed IS NULL AND precipitation IS NULL)"""

HOURLY_QUALITY_REPORT = f"""
WITH h AS (SELECT *, {_HOUR} AS hour FROM hourly_records),
d AS (SELECT city, CAST(year(hour) AS INTEGER) AS year, "timestamp", temperature, humidity, wind_speed,
             precipitation, hour, count(*) AS n FROM h GROUP BY ALL),
g AS (SELECT city, year, sum(n) AS rows, sum(n) - count(*) AS repeated_rows,
             coalesce(sum(n) FILTER (WHERE hour IS NULL), 0) AS bad_timestamps,
             coalesce(sum(n) FILTER (WHERE temperature IS NULL), 0) AS null_temperature,
             coalesce(sum(n) FILTER (WHERE humidity IS NULL), 0) AS null_humidity,
             coalesce(sum(n) FILTER (WHERE wind_speed IS NULL), 0) AS null_wind_speed,
             coalesce(sum(n) FILTER (WHERE precipitation IS NULL), 0) AS null_precipitation,
             count(DISTINCT hour) AS hours, min(hour) AS first_hour, max(hour) AS last_hour
      FROM d GROUP BY 1, 2)
SELECT city, year, rows, repeated_rows, bad_timestamps, null_temperature, null_humidity, null_wind_speed,
       null_precipitation,
       CASE WHEN year IS NOT NULL THEN hours END AS hours,
       CASE WHEN year IS NOT NULL THEN CAST((epoch(last_hour) - epoch(first_hour)) / 3600 AS BIGINT) + 1 END
         AS expected_hours,
       CASE WHEN year IS NOT NULL THEN CAST((epoch(last_hour) - epoch(first_hour)) / 3600 AS BIGINT) + 1 - hours END
         AS missing_hours
FROM g"""

HOURLY_GAPS = f"""
WITH hrs AS (SELECT DISTINCT city, date_trunc('hour', {_HOUR}) AS hour FROM hourly_records WHERE {_HOUR_OK}),
n AS (SELECT city, hour, lead(hour) OVER (PARTITION BY city ORDER BY hour) AS nxt FROM hrs)
SELECT city, hour + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(nxt) - epoch(hour)) / 3600 AS BIGINT) - 1 AS missing_hours
FROM n WHERE nxt > hour + INTERVAL 1 HOUR"""

WEATHER_SILVER = f"""
SELECT latitude, longitude, temperature_2m_max AS temp_max, temperature_2m_min AS temp_min,
       {_day('date')} AS date
FROM daily_weather"""

WEATHER_MEDALLION = f"""
SELECT {_day('date')} AS date, avg(temperature_2m_max) AS avg_temp_max, avg(temperature_2m_min) AS avg_temp_min
FROM daily_weather GROUP BY 1"""

DAILY_WEATHER_CONFLICTS = """
WITH v AS (SELECT latitude, longitude, date, temperature_2m_max, temperature_2m_min, count(*) AS n
           FROM daily_weather GROUP BY ALL)
SELECT latitude, longitude, date, sum(n) AS rows, count(*) AS versions,
       coalesce(sum(n) FILTER (WHERE temperature_2m_max < temperature_2m_min), 0) AS inverted
FROM v GROUP BY 1, 2, 3
HAVING (sum(n) > 1 AND count(*) > 1) OR coalesce(sum(n) FILTER (WHERE temperature_2m_max < temperature_2m_min), 0) > 0"""

TEMPERATURE_HOURS_CITY_MONTH = f"""
WITH {_VALID_HOURLY}
SELECT city, strftime(hour, '%Y-%m') AS month, count(*) AS hours FROM vh WHERE temperature IS NOT NULL
GROUP BY 1, 2"""

# --- landed archive responses ---------------------------------------------------------------------

WEATHER_ARCHIVE_INGEST = f"""
WITH {_LANDINGS}, lsrc AS (SELECT * FROM lp WHERE latest AND valid), {_LANDING_ROWS}
SELECT city, "timestamp", temperature, humidity, wind_speed, precipitation FROM lr"""

ARCHIVE_RECORDS_LENIENT = f"""
WITH {_LANDINGS}, lsrc AS (SELECT * FROM lp WHERE latest AND is_object), {_LANDING_ROWS}
SELECT city, "timestamp", temperature, humidity, wind_speed, precipitation FROM lr"""

HOURLY_TABLE_MERGE = f"""
WITH {_LANDINGS}, lsrc AS (SELECT * FROM lp WHERE valid), {_LANDING_ROWS}
SELECT city, "timestamp", temperature, humidity, wind_speed, precipitation, landing_id FROM (
  SELECT *, row_number() OVER (PARTITION BY city, "timestamp" ORDER BY landed_at DESC, landing_id DESC) AS rn
  FROM lr) x
WHERE rn = 1"""

CURATE_HOURLY_WEATHER = f"""
WITH {_LANDINGS},
c AS (SELECT doc FROM lp WHERE latest AND is_object AND doc.hourly.time IS NOT NULL
        AND doc.hourly.temperature_2m IS NOT NULL AND doc.hourly.rain IS NOT NULL
        AND doc.hourly.relative_humidity_2m IS NOT NULL)
SELECT doc.latitude AS latitude, doc.longitude AS longitude, doc.hourly.time[i + 1] AS "timestamp",
       doc.hourly.temperature_2m[i + 1] AS temperature, doc.hourly.rain[i + 1] AS rain_mm,
       doc.hourly.relative_humidity_2m[i + 1] AS humidity
FROM (SELECT doc, unnest(range(greatest(len(doc.hourly.time), len(doc.hourly.temperature_2m),
                                        len(doc.hourly.rain), len(doc.hourly.relative_humidity_2m)))) AS i
      FROM c) x"""

LANDING_VALIDATION = f"""
WITH {_LANDINGS}
SELECT landing_id, city,
       CAST(try_strptime(regexp_extract(path, '_weather_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})_', 1), '%Y-%m-%d') AS DATE)
         AS start_date,
       CAST(try_strptime(regexp_extract(path, '_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.json$', 1), '%Y-%m-%d') AS DATE)
         AS end_date,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN doc.hourly IS NULL OR doc.hourly.time IS NULL THEN 'no_hourly'
            WHEN doc.hourly.temperature_2m IS NULL OR doc.hourly.relative_humidity_2m IS NULL
                 OR doc.hourly.rain IS NULL OR doc.hourly.wind_speed_10m IS NULL
                 OR doc.hourly.precipitation IS NULL THEN 'missing_array'
            WHEN len(doc.hourly.temperature_2m) <> len(doc.hourly.time)
                 OR len(doc.hourly.relative_humidity_2m) <> len(doc.hourly.time)
                 OR len(doc.hourly.rain) <> len(doc.hourly.time)
                 OR len(doc.hourly.wind_speed_10m) <> len(doc.hourly.time)
                 OR len(doc.hourly.precipitation) <> len(doc.hourly.time) THEN 'ragged'
            ELSE 'ok' END AS verdict,
       CAST(len(doc.hourly.time) AS INTEGER) AS hours, latest
FROM lp"""

LANDING_REVISION_SUMMARY = f"""
WITH {_LANDINGS},
g AS (SELECT path, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
      FROM lp GROUP BY path HAVING count(*) >= 2)
SELECT l.city,
       CAST(try_strptime(regexp_extract(g.path, '_weather_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})_', 1), '%Y-%m-%d') AS DATE)
         AS start_date,
       CAST(try_strptime(regexp_extract(g.path, '_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.json$', 1), '%Y-%m-%d') AS DATE)
         AS end_date,
       g.landings, g.first_landed_at, g.last_landed_at, l.landing_id AS latest_landing_id, l.valid AS latest_valid
FROM g JOIN lp l ON l.path = g.path AND l.latest"""

RECORDS_VS_LANDING_RECONCILIATION = f"""
WITH {_LANDINGS}, lsrc AS (SELECT * FROM lp WHERE latest AND valid), {_LANDING_ROWS}, {_VALID_HOURLY},
land AS (SELECT city, "timestamp", arg_max(temperature, (landed_at, landing_id)) AS lt,
                bool_or(true) AS l FROM lr GROUP BY 1, 2),
rec AS (SELECT city, "timestamp", temperature AS rt FROM vh),
k AS (SELECT coalesce(r.city, l.city) AS city, coalesce(r."timestamp", l."timestamp") AS "timestamp",
             r.city IS NOT NULL AS has_r, l.city IS NOT NULL AS has_l,
             r.city IS NOT NULL AND l.city IS NOT NULL AND r.rt IS DISTINCT FROM l.lt AS diff
      FROM rec r FULL OUTER JOIN land l ON l.city = r.city AND l."timestamp" = r."timestamp"),
pk AS (SELECT city, "timestamp", bool_or(has_r) AS has_r, bool_or(has_l) AS has_l, bool_or(diff) AS diff
       FROM k GROUP BY 1, 2)
SELECT city, substr("timestamp", 1, 7) AS month,
       count(*) FILTER (WHERE has_r AND NOT has_l) AS only_records,
       count(*) FILTER (WHERE has_l AND NOT has_r) AS only_landing,
       count(*) FILTER (WHERE has_r AND has_l) AS both,
       count(*) FILTER (WHERE diff) AS differing
FROM pk GROUP BY 1, 2"""

# --- current conditions ---------------------------------------------------------------------------

CURRENT_WEATHER_INGEST = f"""
WITH {_calls()},
l AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY requested_at DESC, reading_id DESC) AS rn
      FROM calls WHERE accepted)
SELECT city, req_lat AS parcel_lat, req_lon AS parcel_lon,
       strftime(to_timestamp(dt) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS "timestamp",
       temp_c, humidity_pct, wind_speed_m_s, pressure_hPa
FROM l WHERE rn = 1"""

CURRENT_WEATHER_HISTORY = f"""
WITH d AS (SELECT city, requested_at, status, body, min(reading_id) AS reading_id, 0.0 AS req_lat, 0.0 AS req_lon
           FROM current_readings GROUP BY city, requested_at, status, body),
{_calls('d')}
SELECT city, reading_id, requested_at AS valid_from,
       lead(requested_at) OVER (PARTITION BY city ORDER BY requested_at, reading_id) AS valid_to,
       to_timestamp(dt) AT TIME ZONE 'UTC' AS observed_at, temp_c, humidity_pct, pressure_hPa, wind_speed_m_s
FROM calls WHERE accepted"""

LATE_CURRENT_READINGS = f"""
WITH {_calls()},
a AS (SELECT *, epoch_us(requested_at) - CAST(trunc(dt * 1000000) AS BIGINT) AS lag_us FROM calls WHERE accepted)
SELECT reading_id, city, requested_at, to_timestamp(dt) AT TIME ZONE 'UTC' AS observed_at,
       lag_us // 1000000 AS lag_seconds
FROM a WHERE lag_us > CAST(3600 AS BIGINT) * 1000000"""

FETCH_FAILURE_SUMMARY = f"""
WITH {_calls()}
SELECT city, strftime(requested_at, '%Y-%m') AS month, count(*) AS calls,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE status >= 400) AS http_errors,
       count(*) FILTER (WHERE status IS NULL) AS transport_errors,
       count(*) FILTER (WHERE status < 400 AND NOT usable) AS unusable
FROM calls GROUP BY 1, 2"""

STALE_SNAPSHOT_CITIES = f"""
WITH {_calls()},
pc AS (SELECT city, max(requested_at) FILTER (WHERE accepted) AS last_accepted, count(*) AS calls
       FROM calls GROUP BY city),
nw AS (SELECT max(requested_at) AS now FROM calls)
SELECT pc.city, pc.last_accepted, pc.calls,
       (SELECT count(*) FROM calls c WHERE c.city = pc.city AND NOT c.accepted
          AND (pc.last_accepted IS NULL OR c.requested_at > pc.last_accepted)) AS failed_since
FROM pc, nw
WHERE pc.last_accepted IS NULL OR pc.last_accepted < nw.now - INTERVAL 24 HOUR"""

CURRENT_ARCHIVE_TEMPERATURE_GAP = f"""
WITH d AS (SELECT city, requested_at, status, body, min(reading_id) AS reading_id, 0.0 AS req_lat, 0.0 AS req_lon
           FROM current_readings GROUP BY city, requested_at, status, body),
{_calls('d')}, {_VALID_HOURLY},
cu AS (SELECT city, date_trunc('hour', to_timestamp(dt) AT TIME ZONE 'UTC') AS hour_start,
              avg(temp_c) AS current_temp FROM calls WHERE accepted GROUP BY 1, 2),
ar AS (SELECT city, date_trunc('hour', hour) AS hour_start, avg(temperature) AS archive_temp FROM vh GROUP BY 1, 2)
SELECT cu.city, cu.hour_start, cu.current_temp, ar.archive_temp, cu.current_temp - ar.archive_temp AS difference
FROM cu JOIN ar ON ar.city = cu.city AND ar.hour_start = cu.hour_start
WHERE cu.current_temp IS NOT NULL AND ar.archive_temp IS NOT NULL"""

# --- images ---------------------------------------------------------------------------------------

IMAGERY_INGEST = f"""
WITH {_IMAGES}
SELECT city, filename, fetched_at AT TIME ZONE 'UTC' AS fetched_at, coalesce(octet_length(content), 0) AS length,
       content
FROM landed"""

IMAGE_CHECKSUMS = f"""
WITH {_IMAGES}
SELECT city, filename, file_id, octet_length(coalesce(content, ''::BLOB)) AS length,
       md5(coalesce(content, ''::BLOB)) AS md5
FROM landed"""

LOCAL_TIF_SELECTION = """
SELECT file_id, filename, coalesce(octet_length(content), 0) AS length FROM image_files
WHERE source = 'local' AND suffix(filename, '.tif') AND NOT contains(filename, '/')"""

# --- results of the streaming jobs -----------------------------------------------------------------

CURRENT_WEATHER_HOURLY_STREAM = f"""
WITH d AS (SELECT city, requested_at, status, body, min(reading_id) AS reading_id, 0.0 AS req_lat, 0.0 AS req_lon
           FROM current_readings GROUP BY city, requested_at, status, body),
{_calls('d')}
SELECT city, date_trunc('hour', to_timestamp(dt) AT TIME ZONE 'UTC') AS hour_start, count(*) AS readings,
       avg(temp_c) AS temp_mean, max(temp_c) AS temp_max, avg(pressure_hPa) AS pressure_mean
FROM calls WHERE accepted GROUP BY 1, 2"""

SCENE_STREAM_NDVI = f"""
WITH {_MATCHES}{_stats('matches')}
SELECT m.city, m.scene_id, strftime(m.acquired_at, '%Y-%m-%d') AS date, s.ndvi_mean,
       coalesce(s.valid_pixels, 0) AS pixel_count
FROM matches m LEFT JOIN stats s ON s.city = m.city AND s.scene_id = m.scene_id"""

# --- nested results ---------------------------------------------------------------------------------

ARCHIVE_TO_PARQUET = f"""
WITH {_LANDINGS}
SELECT landing_id, city, landed_at, doc.latitude AS latitude, doc.longitude AS longitude, doc.timezone AS timezone,
       doc.elevation AS elevation, doc.hourly AS hourly
FROM lp WHERE is_object"""

NDVI_COLLECTION_DOCUMENTS = f"""
WITH {_SERIES}
SELECT city, CAST(substr(date, 1, 4) AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS feature_count,
       list({{'date': date, 'ndvi_mean': ndvi_mean}} ORDER BY date, scene_id) AS features
FROM series GROUP BY 1, 2"""

GROWING_DEGREE_DAYS = f"""
WITH {_VALID_HOURLY},
d AS (SELECT city, CAST(hour AS DATE) AS date, min(temperature) AS temp_min, max(temperature) AS temp_max
      FROM vh GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN temp_max IS NOT NULL THEN greatest(0.0, (temp_max + temp_min) / 2 - 10.0) END AS gdd FROM d)
SELECT city, date, temp_min, temp_max, gdd,
       coalesce(sum(gdd) OVER (PARTITION BY city, year(date) ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS gdd_season
FROM g"""

NDVI_WEATHER_LAG_CORRELATION = f"""
WITH {_SERIES}, {_DAILY_WEATHER},
sc AS (SELECT city, scene_id, CAST(date AS DATE) AS date, ndvi_mean FROM series WHERE ndvi_mean IS NOT NULL),
ps AS (
  SELECT sc.city, sc.scene_id, sc.ndvi_mean,
         CASE WHEN count(dw.precipitation_sum) FILTER (WHERE dw.date >= sc.date - 7) = 7
              THEN sum(dw.precipitation_sum) FILTER (WHERE dw.date >= sc.date - 7) END AS p7,
         CASE WHEN count(dw.precipitation_sum) FILTER (WHERE dw.date >= sc.date - 14) = 14
              THEN sum(dw.precipitation_sum) FILTER (WHERE dw.date >= sc.date - 14) END AS p14,
         CASE WHEN count(dw.precipitation_sum) = 30 THEN sum(dw.precipitation_sum) END AS p30,
         CASE WHEN count(dw.temperature_mean) = 30 THEN avg(dw.temperature_mean) END AS t30
  FROM sc LEFT JOIN dw ON dw.city = sc.city AND dw.date >= sc.date - 30 AND dw.date < sc.date
  GROUP BY sc.city, sc.scene_id, sc.ndvi_mean)
SELECT city, count(*) AS scenes,
       CASE WHEN count(p7) >= 2 AND NOT isnan(corr(ndvi_mean, p7)) THEN corr(ndvi_mean, p7) END AS corr_precip_7d,
       CASE WHEN count(p14) >= 2 AND NOT isnan(corr(ndvi_mean, p14)) THEN corr(ndvi_mean, p14) END
         AS corr_precip_14d,
       CASE WHEN count(p30) >= 2 AND NOT isnan(corr(ndvi_mean, p30)) THEN corr(ndvi_mean, p30) END
         AS corr_precip_30d,
       CASE WHEN count(t30) >= 2 AND NOT isnan(corr(ndvi_mean, t30)) THEN corr(ndvi_mean, t30) END AS corr_temp_30d
FROM ps GROUP BY city"""

WEATHER_STRESS_DAYS = f"""
WITH {_VALID_HOURLY},
d AS (SELECT city, CAST(hour AS DATE) AS date, min(temperature) AS temp_min, max(temperature) AS temp_max,
             sum(precipitation) AS precipitation_sum
      FROM vh GROUP BY 1, 2)
SELECT city, strftime(date, '%Y-%m') AS month, count(*) AS days,
       count(*) FILTER (WHERE temp_min < 0.0) AS frost_days,
       count(*) FILTER (WHERE temp_max > 30.0) AS heat_days,
       count(*) FILTER (WHERE round(precipitation_sum, 6) >= 1.0) AS wet_days,
       sum(precipitation_sum) AS precipitation_sum
FROM d GROUP BY 1, 2"""

TEMPERATURE_ALERTS = f"""
WITH d AS (SELECT city, requested_at, status, body, min(reading_id) AS reading_id, 0.0 AS req_lat, 0.0 AS req_lon
           FROM current_readings GROUP BY city, requested_at, status, body),
{_calls('d')},
k AS (SELECT city, reading_id, dt, temp_c, CASE WHEN temp_c < 0 THEN 'frost' WHEN temp_c > 30 THEN 'heat' END AS kind
      FROM calls WHERE accepted AND temp_c IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY dt, reading_id)
                - row_number() OVER (PARTITION BY city, kind ORDER BY dt, reading_id) AS run FROM k)
SELECT arg_min(reading_id, (dt, reading_id)) AS first_reading_id, city, kind,
       to_timestamp(min(dt)) AT TIME ZONE 'UTC' AS started_at, to_timestamp(max(dt)) AT TIME ZONE 'UTC' AS ended_at,
       count(*) AS readings, CASE WHEN kind = 'frost' THEN min(temp_c) ELSE max(temp_c) END AS extreme_c
FROM n WHERE kind IS NOT NULL GROUP BY city, kind, run"""

# --- weather at farms ------------------------------------------------------------------------------

FARM_DAILY_EXTREMES = f"""
WITH {_FARMS},
v AS (SELECT DISTINCT latitude AS grid_lat, longitude AS grid_lon, {_day('date')} AS date, temperature_2m_max AS hi,
             temperature_2m_min AS lo FROM daily_weather WHERE {_day('date')} IS NOT NULL),
p AS (SELECT DISTINCT grid_lat, grid_lon FROM v),
m AS (SELECT city, grid_lat, grid_lon, {_hav('f.lat', 'f.lon', 'grid_lat', 'grid_lon')} AS distance_m FROM farms f, p),
t AS (SELECT *, min(distance_m) OVER (PARTITION BY city) AS least FROM m),
b AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY grid_lat, grid_lon) AS rn FROM t
      WHERE distance_m < least + 0.001)
SELECT city, date, grid_lat, grid_lon, distance_m, avg(hi) AS temp_max, avg(lo) AS temp_min
FROM b JOIN v USING (grid_lat, grid_lon) WHERE rn = 1 GROUP BY ALL"""

_MEASURES = ["temperature", "humidity", "wind_speed", "precipitation"]


def _line(m: str) -> str:
    """The nearest earlier and later known value of a measure within five hours, and the value between them."""
    return f"""
{m}_line AS (
  SELECT h.city, h.hour, arg_max(b.{m}, b.hour) AS v0, max(b.hour) AS t0, arg_min(a.{m}, a.hour) AS v1, min(a.hour) AS t1
  FROM k h JOIN k b ON b.city = h.city AND b.{m} IS NOT NULL AND b.hour < h.hour AND b.hour >= h.hour - INTERVAL 5 HOUR
           JOIN k a ON a.city = h.city AND a.{m} IS NOT NULL AND a.hour > h.hour AND a.hour <= h.hour + INTERVAL 5 HOUR
  WHERE h.{m} IS NULL GROUP BY 1, 2)"""


def _between(m: str) -> str:
    line = f"{m}_line"
    return (f"CASE WHEN {line}.t1 - {line}.t0 <= INTERVAL 6 HOUR THEN {line}.v0 + ({line}.v1 - {line}.v0)"
            f" * (epoch(k.hour) - epoch({line}.t0)) / (epoch({line}.t1) - epoch({line}.t0)) END")


_LINES = _MEASURES[:3]

HOURLY_WEATHER_COMPLETE = f"""
WITH {_LANDINGS}, lsrc AS (SELECT * FROM lp WHERE valid), {_LANDING_ROWS}, {_VALID_HOURLY},
merged AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY city, "timestamp" ORDER BY landed_at DESC, landing_id DESC) AS rn FROM lr) x
  WHERE rn = 1),
r AS (SELECT city, date_trunc('hour', hour) AS hour, {', '.join(f'avg({m}) AS {m}' for m in _MEASURES)} FROM vh GROUP BY 1, 2),
e AS (SELECT city, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM r GROUP BY city),
k AS (SELECT e.city, e.hour, {', '.join(f'coalesce(r.{m}, g.{m}) AS {m}' for m in _MEASURES)},
             {' OR '.join(f'(r.{m} IS NULL AND g.{m} IS NOT NULL)' for m in _MEASURES)} AS landed
      FROM e LEFT JOIN r USING (city, hour)
             LEFT JOIN merged g ON g.city = e.city AND g."timestamp" = strftime(e.hour, '%Y-%m-%dT%H:%M')),
{','.join(_line(m) for m in _LINES)}
SELECT k.city, k.hour AS hour_start, {', '.join(f'coalesce(k.{m}, {_between(m)}) AS {m}' for m in _LINES)}, k.precipitation,
       k.landed OR {' OR '.join(f'({_between(m)}) IS NOT NULL' for m in _LINES)} AS filled
FROM k {' '.join(f'LEFT JOIN {m}_line ON {m}_line.city = k.city AND {m}_line.hour = k.hour' for m in _LINES)}"""

# --- image runs ------------------------------------------------------------------------------------

IMAGERY_SNAPSHOT_RUNS = """
WITH f AS (SELECT *, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS month, coalesce(octet_length(content), 0) AS size,
                  coalesce((source = 'wms' AND status = 200)
                           OR (source = 'local' AND suffix(filename, '.tif') AND NOT contains(filename, '/')), false) AS ok
           FROM image_files),
m AS (SELECT month, count(*) AS attempts, count(*) FILTER (WHERE NOT ok) AS rejected FROM f GROUP BY month),
c AS (SELECT city, filename, month, arg_max(size, (fetched_at, file_id)) AS size FROM f WHERE ok GROUP BY ALL),
o AS (SELECT month, size, lag(size) OVER (PARTITION BY city, filename ORDER BY month) AS old FROM c),
d AS (SELECT month, count(*) FILTER (WHERE old IS NULL) AS added, count(old) AS replaced, sum(size - coalesce(old, 0)) AS grown
      FROM o GROUP BY month)
SELECT month, attempts, rejected, coalesce(added, 0) AS added, coalesce(replaced, 0) AS replaced,
       sum(coalesce(added, 0)) OVER (ORDER BY month) AS stored_files, sum(coalesce(grown, 0)) OVER (ORDER BY month) AS stored_bytes
FROM m LEFT JOIN d USING (month)"""

# --- requests still owed, and map tiles ------------------------------------------------------------

COLLECTION_BACKFILL_REQUESTS = f"""
WITH {_FARMS}, {_LANDINGS}, {_IMAGES},
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS start_date),
ar AS (SELECT city, start_date, last_day(start_date) AS end_date,
              '/data/raw/weather/' || city || '/' || city || '_weather_' || strftime(start_date, '%Y-%m-%d') || '_'
              || strftime(last_day(start_date), '%Y-%m-%d') || '.json' AS path FROM farms, months),
im AS (SELECT city, city || '_satellite_' || CAST(lat AS VARCHAR) || '_' || CAST(lon AS VARCHAR) || '.jpg' AS path FROM farms)
SELECT 'archive' AS feed, city, start_date, end_date, path, (SELECT count(*) FROM weather_landing w WHERE w.path = ar.path) AS attempts,
       30 AS timeout_s
FROM ar WHERE path NOT IN (SELECT path FROM lp WHERE latest AND valid)
UNION ALL
SELECT 'image', city, NULL, NULL, path,
       (SELECT count(*) FROM image_files i WHERE i.source = 'wms' AND i.city = im.city AND i.filename = im.path), 20
FROM im WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.city = im.city AND l.filename = im.path)"""

NDVI_TILE_PYRAMID = """
WITH p AS (SELECT DISTINCT scene_id, lat, lon, b4, b8 FROM pixels WHERE b4 >= 0 AND b8 >= 0 AND b4 + b8 > 0),
z AS (SELECT strftime(s.acquired_at AT TIME ZONE 'UTC', '%Y-%m') AS month, zoom, (b8 - b4) / CAST(b8 + b4 AS DOUBLE) AS ndvi,
             CAST(floor((lon + 180) / 360 * pow(2, zoom)) AS BIGINT) AS x,
             CAST(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * pow(2, zoom)) AS BIGINT) AS y
      FROM p JOIN scenes s USING (scene_id), (SELECT unnest(range(15)) AS zoom)
      WHERE lon >= -180 AND lon < 180 AND abs(lat) <= 85.0511)
SELECT month, CAST(zoom AS INT) AS zoom, x, y, count(*) AS pixels, avg(ndvi) AS ndvi_mean FROM z GROUP BY ALL"""
