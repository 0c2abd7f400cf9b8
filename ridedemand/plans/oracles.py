"""Reference SQL (DuckDB dialect) stating what the queries return.

Each statement runs over the raw tables registered as views under their
names (``trip_records``, ``weather_lines``, ``daily_weather_lines``,
``prediction_rows``).  They restate the parsing rules independently of the
Spark code: the tests run both and compare the rows.  Dialect notes: DuckDB
reads ``'320.0'`` as an integer, so integer text is matched by pattern first;
its ``isodow`` counts Monday as 1; integer sums are cast back to BIGINT.
"""

# Trip start layouts: M/D/YYYY H:MM[:SS] and YYYY-MM-DD HH:MM:SS[.fraction].
_US = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?$"


def _ts(col: str) -> str:
    s = f"trim({col}, ' \"')"
    us = [f"CAST(regexp_extract({s}, '{_US}', {i}) AS BIGINT)" for i in (3, 1, 2, 4, 5)]
    us_sec = f"COALESCE(TRY_CAST(NULLIF(regexp_extract({s}, '{_US}', 6), '') AS BIGINT), 0)"
    iso = [f"CAST(regexp_extract({s}, '{_ISO}', {i}) AS BIGINT)" for i in (1, 2, 3, 4, 5, 6)]
    frac = f"COALESCE(TRY_CAST(rpad(left(NULLIF(regexp_extract({s}, '{_ISO}', 7), ''), 6), 6, '0') AS BIGINT), 0)"
    return (
        f"CASE WHEN regexp_matches({s}, '{_US}') THEN try(make_timestamp({', '.join(us)}, {us_sec})) "
        f"WHEN regexp_matches({s}, '{_ISO}') THEN try(make_timestamp({', '.join(iso)}) + to_microseconds({frac})) END"
    )


def _int(col: str) -> str:
    return f"CASE WHEN regexp_matches(trim({col}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({col}) AS INTEGER) END"


def _dbl(col: str) -> str:
    d = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return f"CASE WHEN NOT isnan({d}) THEN {d} END"


def _num_int(col: str) -> str:
    return f"TRY_CAST(trunc({_dbl(col)}) AS INTEGER)"


TRIPS_CTE = f"""trips AS (
  SELECT file_name, trip_duration, start_time, stop_time, start_station_id, start_station_name, start_lat, start_lon,
         end_station_id, end_station_name, end_lat, end_lon, bike_id, user_type, birth_year, gender,
         COALESCE(trim(start_time) IN ('starttime', 'Start Time'), false) AS is_header,
         {_dbl('trip_duration')} AS duration_s,
         {_ts('start_time')} AS start_ts,
         {_ts('stop_time')} AS stop_ts,
         {_int('start_station_id')} AS start_id,
         trim(start_station_name) AS start_name,
         {_dbl('start_lat')} AS start_lat_d,
         {_dbl('start_lon')} AS start_lon_d,
         {_int('end_station_id')} AS end_id,
         trim(end_station_name) AS end_name,
         {_dbl('end_lat')} AS end_lat_d,
         {_dbl('end_lon')} AS end_lon_d,
         {_num_int('bike_id')} AS bike,
         {_int('bike_id')} AS bike_int,
         trim(user_type) AS user_type_t,
         {_num_int('birth_year')} AS birth,
         {_num_int('gender')} AS gender_i,
         {_int('gender')} AS gender_int
  FROM trip_records)"""

DEPARTURES_CTE = TRIPS_CTE + """,
deps AS (SELECT * FROM trips WHERE start_ts IS NOT NULL AND start_id IS NOT NULL)"""

STATION_DAILY_SQL = DEPARTURES_CTE + """
SELECT start_id AS station_id, CAST(start_ts AS DATE) AS trip_date,
       CAST(weekofyear(CAST(start_ts AS DATE)) AS INTEGER) AS iso_week,
       CAST(isodow(CAST(start_ts AS DATE)) < 6 AS INTEGER) AS is_weekday,
       count(*) AS demand
FROM deps GROUP BY 1, 2, 3, 4"""

STATION_DAILY_DEMAND_SQL = "WITH " + STATION_DAILY_SQL

ROUTE_WEEKLY_DEMAND_SQL = "WITH " + DEPARTURES_CTE + """
SELECT start_id AS start_station_id, end_id AS end_station_id,
       CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month,
       CAST(weekofyear(start_ts) AS INTEGER) AS iso_week, CAST(isodow(start_ts) < 6 AS INTEGER) AS is_weekday,
       count(*) AS trips
FROM deps GROUP BY ALL"""

MONTHLY_TRIP_COUNTS_SQL = "WITH " + TRIPS_CTE + """,
m AS (SELECT CAST(month(start_ts) AS INTEGER) AS month, count(*) AS trips FROM trips WHERE start_ts IS NOT NULL GROUP BY 1)
SELECT CAST(r.month AS INTEGER) AS month, COALESCE(m.trips, 0) AS trips
FROM range(1, 13) r(month) LEFT JOIN m ON m.month = r.month"""

AVERAGE_MONTHLY_DEMAND_SQL = "WITH " + TRIPS_CTE + """,
m AS (SELECT CAST(month(start_ts) AS INTEGER) AS month, count(*) AS trips, count(DISTINCT year(start_ts)) AS years
      FROM trips WHERE start_ts IS NOT NULL GROUP BY 1)
SELECT CAST(r.month AS INTEGER) AS month, COALESCE(m.trips, 0) AS trips, COALESCE(m.years, 0) AS years,
       CASE WHEN COALESCE(m.years, 0) > 0 THEN m.trips / m.years END AS avg_trips
FROM range(1, 13) r(month) LEFT JOIN m ON m.month = r.month"""

STATION_TOTAL_DEMAND_SQL = "WITH " + TRIPS_CTE + """
SELECT start_id AS station_id, count(*) AS trips FROM trips WHERE start_id IS NOT NULL GROUP BY 1"""

STATION_DEMAND_FEATURES_SQL = "WITH " + STATION_DAILY_SQL.replace("FROM deps GROUP BY", "FROM deps WHERE start_id = 320 GROUP BY")
STATION_DEMAND_FEATURES_SQL = "WITH " + DEPARTURES_CTE + """
SELECT CAST(start_ts AS DATE) AS trip_date, CAST(weekofyear(CAST(start_ts AS DATE)) AS INTEGER) AS iso_week,
       CAST(isodow(CAST(start_ts AS DATE)) < 6 AS INTEGER) AS is_weekday, CAST(count(*) AS DOUBLE) AS label
FROM deps WHERE start_id = 320 GROUP BY 1, 2, 3"""

STATION_HOURLY_PROFILE_SQL = "WITH " + DEPARTURES_CTE + """
SELECT start_id AS station_id, CAST(hour(start_ts) AS INTEGER) AS hour, count(*) AS trips,
       count(DISTINCT CAST(start_ts AS DATE)) AS days_active
FROM deps GROUP BY 1, 2"""

STATION_NET_FLOW_SQL = "WITH " + TRIPS_CTE + """,
f AS (SELECT start_id AS station_id, CAST(start_ts AS DATE) AS d, 1 AS dep, 0 AS arr FROM trips
      WHERE start_ts IS NOT NULL AND start_id IS NOT NULL
      UNION ALL
      SELECT end_id, CAST(stop_ts AS DATE), 0, 1 FROM trips WHERE stop_ts IS NOT NULL AND end_id IS NOT NULL)
SELECT station_id, d AS flow_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM f GROUP BY 1, 2"""

PAIRS_CTE = TRIPS_CTE + """,
pairs AS (SELECT start_id AS start_station_id, end_id AS end_station_id, count(*) AS trips
          FROM trips WHERE start_id IS NOT NULL AND end_id IS NOT NULL GROUP BY 1, 2)"""

TOP_DESTINATIONS_SQL = "WITH " + PAIRS_CTE + """,
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY start_station_id ORDER BY trips DESC, end_station_id) AS INTEGER) AS rank,
             sum(trips) OVER (PARTITION BY start_station_id) AS total FROM pairs)
SELECT start_station_id, rank, end_station_id, trips, trips / total AS share FROM r WHERE rank <= 5"""

STATION_WEEKLY_DEMAND_SQL = "WITH " + DEPARTURES_CTE + """
SELECT start_id AS station_id, CAST(isoyear(CAST(start_ts AS DATE)) AS INTEGER) AS iso_year,
       CAST(weekofyear(CAST(start_ts AS DATE)) AS INTEGER) AS iso_week, count(*) AS trips
FROM deps GROUP BY 1, 2, 3"""

ROUND_TRIP_SHARE_SQL = "WITH " + PAIRS_CTE + """
SELECT start_station_id AS station_id, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(CASE WHEN start_station_id = end_station_id THEN trips ELSE 0 END) AS BIGINT) AS round_trips,
       sum(CASE WHEN start_station_id = end_station_id THEN trips ELSE 0 END) / sum(trips) AS share
FROM pairs GROUP BY 1"""

ROUTE_SYMMETRY_SQL = "WITH " + PAIRS_CTE + """,
s AS (SELECT least(start_station_id, end_station_id) AS a, greatest(start_station_id, end_station_id) AS b,
             CAST(sum(CASE WHEN start_station_id < end_station_id THEN trips ELSE 0 END) AS BIGINT) AS ab,
             CAST(sum(CASE WHEN start_station_id > end_station_id THEN trips ELSE 0 END) AS BIGINT) AS ba
      FROM pairs WHERE start_station_id <> end_station_id GROUP BY 1, 2)
SELECT a AS station_a, b AS station_b, ab AS a_to_b, ba AS b_to_a, abs(ab - ba) / (ab + ba) AS imbalance FROM s"""

STATION_DURATION_STATS_SQL = "WITH " + TRIPS_CTE + """
SELECT start_id AS station_id, count(*) AS trips, avg(duration_s) AS mean_s, min(duration_s) AS min_s,
       max(duration_s) AS max_s, count(*) FILTER (WHERE duration_s > 86400) AS long_trips
FROM trips WHERE start_id IS NOT NULL AND duration_s IS NOT NULL GROUP BY 1"""

WEEKDAY_WEEKEND_RATIO_SQL = "WITH " + STATION_DAILY_SQL.replace("\nSELECT start_id AS station_id", ",\ndaily AS (SELECT start_id AS station_id", 1) + """)
SELECT station_id, count(*) FILTER (WHERE is_weekday = 1) AS weekday_days, count(*) FILTER (WHERE is_weekday = 0) AS weekend_days,
       avg(demand) FILTER (WHERE is_weekday = 1) AS weekday_mean, avg(demand) FILTER (WHERE is_weekday = 0) AS weekend_mean,
       CASE WHEN avg(demand) FILTER (WHERE is_weekday = 0) <> 0
            THEN avg(demand) FILTER (WHERE is_weekday = 1) / avg(demand) FILTER (WHERE is_weekday = 0) END AS ratio
FROM daily GROUP BY 1"""

RIDER_PROFILE_SQL = "WITH " + TRIPS_CTE + """,
t AS (SELECT CAST(year(start_ts) AS INTEGER) AS year, user_type_t AS user_type, gender_int AS gender,
             CASE WHEN birth < 1900 THEN birth + 100 ELSE birth END AS byr FROM trips WHERE start_ts IS NOT NULL)
SELECT year, user_type, gender, count(*) AS trips, count(byr) AS with_birth_year, avg(year - byr) AS mean_age
FROM t GROUP BY 1, 2, 3"""

BIKE_DAILY_USAGE_SQL = "WITH " + TRIPS_CTE + """
SELECT bike AS bike_id, CAST(start_ts AS DATE) AS trip_date, count(*) AS trips,
       COALESCE(sum(duration_s), 0.0) AS ride_s, count(DISTINCT start_id) AS stations
FROM trips WHERE start_ts IS NOT NULL AND bike IS NOT NULL GROUP BY 1, 2"""

HOT_STATION_DAILY_PROFILE_SQL = "WITH " + TRIPS_CTE + """,
d AS (SELECT CAST(start_ts AS DATE) AS trip_date, count(*) AS departures, avg(duration_s) AS mean_duration_s,
             count(DISTINCT bike) AS bikes FROM trips WHERE start_id = 320 AND start_ts IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(stop_ts AS DATE) AS trip_date, count(*) AS arrivals FROM trips
      WHERE end_id = 320 AND stop_ts IS NOT NULL GROUP BY 1)
SELECT COALESCE(d.trip_date, a.trip_date) AS trip_date, COALESCE(d.departures, 0) AS departures,
       COALESCE(a.arrivals, 0) AS arrivals, d.mean_duration_s, COALESCE(d.bikes, 0) AS bikes
FROM d FULL JOIN a ON d.trip_date = a.trip_date"""

DEMAND_REPORT_SQL = "WITH " + TRIPS_CTE + """,
t AS (SELECT start_id AS station_id, count(*) AS demand FROM trips WHERE start_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY station_id) AS INTEGER) AS ordinal, station_id, demand FROM t WHERE demand > 0"""

TRIP_FIELD_LIST = ("trip_duration, start_time, stop_time, start_station_id, start_station_name, start_lat, start_lon, "
                   "end_station_id, end_station_name, end_lat, end_lon, bike_id, user_type, birth_year, gender")

REPEATED_TRIP_LINES_SQL = f"""
SELECT {TRIP_FIELD_LIST}, count(*) AS copies FROM trip_records
WHERE NOT COALESCE(trim(start_time) IN ('starttime', 'Start Time'), false)
GROUP BY ALL HAVING count(*) > 1"""

_FILE_MONTH = "try(make_date(TRY_CAST(substr(file_name, 1, 4) AS INTEGER), TRY_CAST(substr(file_name, 5, 2) AS INTEGER), 1))"

LATE_FILED_TRIPS_SQL = "WITH " + TRIPS_CTE + f""",
t AS (SELECT file_name, CASE WHEN regexp_matches(file_name, '^[0-9]{{6}}') THEN {_FILE_MONTH} END AS file_month,
             start_ts, start_id FROM trips)
SELECT file_name, file_month, start_ts, start_id AS start_station_id,
       CAST((year(file_month) * 12 + month(file_month)) - (year(start_ts) * 12 + month(start_ts)) AS INTEGER) AS months_late
FROM t WHERE start_ts IS NOT NULL AND start_ts < file_month"""

TRIP_QUALITY_REPORT_SQL = "WITH " + TRIPS_CTE + f""",
t AS (SELECT *, CASE WHEN regexp_matches(file_name, '^[0-9]{{6}}') THEN {_FILE_MONTH} END AS fm FROM trips),
d AS (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT file_name, {TRIP_FIELD_LIST} FROM trip_records) GROUP BY 1)
SELECT t.file_name, count(*) AS lines, count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE NOT is_header AND start_ts IS NULL) AS bad_start,
       count(*) FILTER (WHERE NOT is_header AND start_id IS NULL) AS no_station,
       count(*) - any_value(d.n) AS repeated,
       count(*) FILTER (WHERE year(start_ts) * 12 + month(start_ts) < year(fm) * 12 + month(fm)) AS late
FROM t JOIN d ON d.file_name = t.file_name GROUP BY 1"""

BIRTH_YEAR_REPAIR_SQL = f"""
WITH t AS (SELECT birth_year AS raw_birth_year, count(*) AS lines FROM trip_records
           WHERE NOT COALESCE(trim(start_time) IN ('starttime', 'Start Time'), false) GROUP BY 1)
SELECT raw_birth_year, {_num_int('raw_birth_year')} AS birth_year,
       CASE WHEN {_num_int('raw_birth_year')} < 1900 THEN {_num_int('raw_birth_year')} + 100
            ELSE {_num_int('raw_birth_year')} END AS repaired, lines
FROM t"""

BIRTH_YEAR_IMPUTE_SQL = "WITH " + TRIPS_CTE + """,
t AS (SELECT *, CASE WHEN birth < 1900 THEN birth + 100 ELSE birth END AS rep,
             (duration_s IS NOT NULL AND start_ts IS NOT NULL AND stop_ts IS NOT NULL AND start_id IS NOT NULL
              AND start_name IS NOT NULL AND start_lat_d IS NOT NULL AND start_lon_d IS NOT NULL AND end_id IS NOT NULL
              AND end_name IS NOT NULL AND end_lat_d IS NOT NULL AND end_lon_d IS NOT NULL AND bike IS NOT NULL
              AND user_type_t IS NOT NULL AND birth IS NOT NULL AND gender_i IS NOT NULL) AS complete
      FROM trips WHERE start_ts IS NOT NULL)
SELECT count(*) FILTER (WHERE complete) AS complete_lines, avg(rep) FILTER (WHERE complete) AS mean_birth_year,
       CAST(trunc(avg(rep) FILTER (WHERE complete)) AS INTEGER) AS fill_value,
       count(*) FILTER (WHERE birth IS NULL) AS filled_lines
FROM t"""

ROUTES_CTE = DEPARTURES_CTE + """,
routes AS (SELECT start_id AS start_station_id, end_id AS end_station_id,
                  CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month,
                  CAST(weekofyear(start_ts) AS INTEGER) AS iso_week, CAST(isodow(start_ts) < 6 AS INTEGER) AS is_weekday,
                  count(*) AS trips
           FROM deps WHERE end_id IS NOT NULL GROUP BY ALL),
labelled AS (SELECT *, CAST((start_station_id + end_station_id + iso_week) % 5 AS INTEGER) AS label FROM routes)"""

ROUTE_CLUSTER_JOIN_PROFILE_SQL = "WITH " + ROUTES_CTE + """
SELECT l.label, count(*) AS pairs, avg(r.trips) AS mean_trips
FROM routes r JOIN labelled l ON r.start_station_id = l.start_station_id AND r.end_station_id = l.end_station_id
GROUP BY 1"""

ROUTE_CLUSTER_PROFILE_FULL_KEY_SQL = "WITH " + ROUTES_CTE + """
SELECT label, count(*) AS rows, avg(trips) AS mean_trips FROM labelled GROUP BY 1"""

APPROX_TOP_ROUTES_SQL = "WITH " + PAIRS_CTE + """
SELECT start_station_id, end_station_id, trips FROM pairs ORDER BY trips DESC, start_station_id, end_station_id LIMIT 100"""

_SPLIT = "substr(md5(concat_ws('|', '11', CAST(start_id AS VARCHAR), CAST(CAST(start_ts AS DATE) AS VARCHAR))), 1, 8) < '9999999a'"

DEMAND_TRAIN_TEST_SPLIT_SQL = "WITH " + DEPARTURES_CTE + f"""
SELECT CAST(start_ts AS DATE) AS trip_date, CASE WHEN any_value({_SPLIT}) THEN 'train' ELSE 'test' END AS split
FROM deps WHERE start_id = 320 GROUP BY 1"""


def _ridge2(src: str, keys: str) -> str:
    """Two-feature standardised ridge fit per group of ``src(x1, x2, y)``."""
    return f"""m AS (SELECT {keys}, count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
                  var_pop(x1) AS a, var_pop(x2) AS d, covar_pop(x1, x2) AS b,
                  covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2, stddev_pop(y) AS s
           FROM {src} GROUP BY {keys}),
f AS (SELECT *, CASE WHEN n > 1 AND s > 0 THEN 1 + 0.3 / s END AS k FROM m),
coef AS (SELECT {keys}, n, my, m1, m2,
    CASE WHEN k IS NULL OR a = 0 THEN 0.0
         WHEN d = 0 THEN c1 / (a * k)
         ELSE (c1 * d * k - b * c2) / (a * d * k * k - b * b) END AS b1,
    CASE WHEN k IS NULL OR d = 0 THEN 0.0
         WHEN a = 0 THEN c2 / (d * k)
         ELSE (a * k * c2 - b * c1) / (a * d * k * k - b * b) END AS b2
  FROM f),
model AS (SELECT {keys}, n, my - b1 * m1 - b2 * m2 AS intercept, b1, b2 FROM coef)"""


DAILY_XY_CTE = STATION_DAILY_SQL.replace("\nSELECT start_id AS station_id", ",\ndaily AS (SELECT start_id AS station_id", 1) + """),
xy AS (SELECT station_id, trip_date, CAST(iso_week AS DOUBLE) AS x1, CAST(is_weekday AS DOUBLE) AS x2,
              CAST(demand AS DOUBLE) AS y FROM daily)"""

PER_STATION_GLM_SQL = "WITH " + DAILY_XY_CTE + ",\n" + _ridge2("xy", "station_id") + """
SELECT m.station_id, m.n AS days, m.intercept, m.b1 AS coef_week, m.b2 AS coef_weekday,
       avg(abs(m.intercept + m.b1 * xy.x1 + m.b2 * xy.x2 - xy.y)) AS mae
FROM model m JOIN xy USING (station_id) GROUP BY ALL"""

DEMAND_GLM_SCORING_SQL = "WITH " + DAILY_XY_CTE + ",\n" + _ridge2("xy", "station_id") + """
SELECT xy.station_id, xy.trip_date, xy.y AS label, m.intercept + m.b1 * xy.x1 + m.b2 * xy.x2 AS prediction
FROM xy JOIN model m USING (station_id)"""

STATION_DEMAND_GLM_SQL = "WITH " + DAILY_XY_CTE + """,
split AS (SELECT *, substr(md5(concat_ws('|', '11', CAST(station_id AS VARCHAR), CAST(trip_date AS VARCHAR))), 1, 8) < '9999999a' AS train
          FROM xy WHERE station_id = 320),
tr AS (SELECT * FROM split WHERE train),
""" + _ridge2("tr", "station_id") + """
SELECT s.trip_date, CAST(s.x1 AS INTEGER) AS iso_week, CAST(s.x2 AS INTEGER) AS is_weekday, s.y AS label,
       m.intercept + m.b1 * s.x1 + m.b2 * s.x2 AS prediction
FROM split s JOIN model m USING (station_id) WHERE NOT s.train"""

# Prediction files --------------------------------------------------------------

CSV_ROWS_CTE = """csv AS (SELECT * FROM prediction_rows WHERE COALESCE(suffix(file_name, 'csv'), false)),
files AS (SELECT DISTINCT run_id, file_name FROM csv),
scored AS (SELECT * FROM csv WHERE label IS NOT NULL AND prediction IS NOT NULL)"""

_STATION_OF_FILE = ("CASE WHEN suffix(file_name, '.csv') AND regexp_matches(substr(file_name, 1, length(file_name) - 4), '^[+-]?[0-9]+$') "
                    "THEN TRY_CAST(substr(file_name, 1, length(file_name) - 4) AS INTEGER) END")

_NE = "CASE WHEN avg(sqrt(label * label + prediction * prediction)) <> 0 THEN avg(abs(label - prediction)) / avg(sqrt(label * label + prediction * prediction)) END"

PREDICTION_MAE_BY_FILE_SQL = "WITH " + CSV_ROWS_CTE + """,
e AS (SELECT run_id, file_name, count(*) AS rows, avg(abs(prediction - label)) AS mae FROM scored GROUP BY 1, 2)
SELECT f.run_id, f.file_name, COALESCE(e.rows, 0) AS rows, e.mae FROM files f LEFT JOIN e USING (run_id, file_name)"""

FILE_ERRORS_CTE = CSV_ROWS_CTE + f""",
e AS (SELECT run_id, file_name, count(*) AS rows, {_NE} AS ne FROM scored GROUP BY 1, 2),
fe AS (SELECT f.run_id, f.file_name, COALESCE(e.rows, 0) AS rows, e.ne FROM files f LEFT JOIN e USING (run_id, file_name))"""

NORMALIZED_ERROR_BY_FILE_SQL = "WITH " + FILE_ERRORS_CTE + """
SELECT run_id, file_name, ne AS normalized_error FROM fe"""

PREDICTION_ERROR_REPORT_SQL = "WITH " + FILE_ERRORS_CTE + f"""
SELECT run_id, file_name, {_STATION_OF_FILE} AS station_id, rows, ne AS normalized_error FROM fe"""

OVERALL_NORMALIZED_ERROR_SQL = "WITH " + FILE_ERRORS_CTE + """,
runs AS (SELECT run_id, max(model_name) AS model_name FROM prediction_rows GROUP BY 1),
o AS (SELECT run_id, count(ne) AS files, avg(ne) AS overall FROM fe GROUP BY 1)
SELECT runs.run_id, runs.model_name, COALESCE(o.files, 0) AS files, o.overall FROM runs LEFT JOIN o USING (run_id)"""

MODEL_RUN_COMPARISON_SQL = "WITH " + CSV_ROWS_CTE + f""",
pf AS (SELECT model_name, run_id, file_name, count(*) AS n, sum(abs(label - prediction)) AS s, {_NE} AS ne
       FROM scored GROUP BY 1, 2, 3)
SELECT model_name, count(DISTINCT run_id) AS runs, CAST(sum(n) AS BIGINT) AS rows, sum(s) / sum(n) AS mae,
       avg(ne) AS mean_normalized_error
FROM pf GROUP BY 1"""

PREDICTION_FILE_INGEST_SQL = "WITH " + CSV_ROWS_CTE + f"""
SELECT run_id, model_name, file_name, row_no, {_STATION_OF_FILE} AS station_id, label, prediction FROM csv"""

_FEATURES = """CASE WHEN regexp_matches(trim(features), '^\\[.*\\]$') THEN
  CASE WHEN trim(substr(trim(features), 2, length(trim(features)) - 2)) = '' THEN CAST([] AS DOUBLE[])
       ELSE list_transform(string_split(substr(trim(features), 2, length(trim(features)) - 2), ','),
                           lambda x: TRY_CAST(trim(x) AS DOUBLE)) END END"""

PREDICTION_FILE_ROWS_SQL = "WITH " + CSV_ROWS_CTE + f""",
p AS (SELECT *, {_FEATURES} AS fa FROM csv)
SELECT run_id, file_name, row_no, {_STATION_OF_FILE} AS station_id,
       CASE WHEN fa IS NOT NULL AND NOT list_bool_or(list_transform(fa, lambda x: x IS NULL OR isnan(x))) THEN fa END AS features,
       label, prediction
FROM p"""

# Weather --------------------------------------------------------------------------


def _wfield(k: int) -> str:
    d = f"TRY_CAST(trim(string_split(line, ',')[{k + 1}]) AS DOUBLE)"
    return f"CASE WHEN NOT isnan({d}) THEN {d} END"


def _numdate(x: str) -> str:
    return (f"CASE WHEN {x} = floor({x}) AND {x} >= 10000101 AND {x} <= 99991231 THEN "
            f"try(make_date(CAST({x} AS BIGINT) // 10000, (CAST({x} AS BIGINT) // 100) % 100, CAST({x} AS BIGINT) % 100)) END")


_FILL_CODES = "9, 99, 999, 9999, 99999, 999999, 999.9"
_COUNT_CODES = "9, 99, 999, 9999, 99999, 999999, 9.9, 99.9, 999.9, 9999.9"
_MATRIX_COUNT_CODES = "9, 99, 999, 9999, 99999, 9.9, 99.9, 999.9, 9999.9"

WEATHER_CTE = f"""w AS (SELECT wx_station, row_idx, line, {_wfield(3)} AS f3, {_wfield(4)} AS f4,
                      {_wfield(21)} AS f21, {_wfield(32)} AS f32 FROM weather_lines),
obs AS (SELECT *, {_numdate('f3')} AS obs_date FROM w)"""

STREAMING_DAILY_WEATHER_SQL = "WITH " + WEATHER_CTE + f"""
SELECT wx_station, obs_date, count(*) AS readings,
       avg(CASE WHEN f21 NOT IN ({_FILL_CODES}) THEN f21 END) AS temp_c,
       avg(CASE WHEN f32 = 999.9 THEN 0.0 ELSE f32 END) AS rain_mm
FROM obs WHERE obs_date IS NOT NULL GROUP BY 1, 2"""

WEATHER_COLUMN_PROFILE_SQL = """WITH cells AS (
  SELECT wx_station, c.k AS col, TRY_CAST(trim(string_split(line, ',')[c.k + 1]) AS DOUBLE) AS d
  FROM weather_lines, range(0, 48) c(k)),
v AS (SELECT wx_station, CAST(col AS INTEGER) AS col, CASE WHEN NOT isnan(d) THEN d END AS value FROM cells)
SELECT wx_station, col, count(*) AS cells, count(*) FILTER (WHERE value IS NULL) AS non_numeric,
       stddev_pop(value) AS std_pop, count(*) FILTER (WHERE value IN (""" + _COUNT_CODES + """)) AS code_cells
FROM v GROUP BY 1, 2"""

WEATHER_COLUMN_VERDICTS_SQL = "WITH p AS (" + WEATHER_COLUMN_PROFILE_SQL.replace("WITH cells AS (", "WITH cells AS (", 1) + """)
SELECT wx_station, col,
  CASE WHEN non_numeric > 0 THEN 'non_numeric'
       WHEN std_pop IS NULL OR std_pop < 0.1 THEN 'low_variance'
       WHEN code_cells * 47335 > cells * 2000 THEN 'sentinel_heavy'
       ELSE 'kept' END AS verdict
FROM p"""

WEATHER_DAY_RUNS_SQL = "WITH " + WEATHER_CTE + """,
l AS (SELECT wx_station, row_idx, obs_date, lag(row_idx) OVER w AS prev_idx,
             lag(day(obs_date)) OVER w AS prev_day FROM obs WINDOW w AS (PARTITION BY wx_station ORDER BY row_idx)),
s AS (SELECT *, prev_idx IS NULL OR prev_day IS NULL OR obs_date IS NULL OR day(obs_date) <> prev_day AS start FROM l),
r AS (SELECT *, sum(CAST(start AS BIGINT)) OVER (PARTITION BY wx_station ORDER BY row_idx) AS run_no FROM s)
SELECT wx_station, row_idx, CAST(run_no AS BIGINT) AS run_no,
       first_value(obs_date) OVER (PARTITION BY wx_station, run_no ORDER BY row_idx) AS run_date
FROM r"""

WEATHER_STATION_COVERAGE_SQL = "WITH " + WEATHER_CTE + f""",
l AS (SELECT *, lag(obs_date) OVER w AS pd, lag(f4) OVER w AS pt, lag(line) OVER w AS pl
      FROM obs WINDOW w AS (PARTITION BY wx_station ORDER BY row_idx))
SELECT wx_station, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, count(*) AS lines,
       count(DISTINCT obs_date) AS days,
       count(*) FILTER (WHERE f21 IS NULL OR f21 IN ({_FILL_CODES})) AS temp_gaps,
       count(*) FILTER (WHERE f32 IS NULL OR f32 = 999.9) AS rain_missing,
       count(*) FILTER (WHERE COALESCE(obs_date < pd OR (obs_date = pd AND f4 < pt), false)) AS out_of_order,
       count(*) FILTER (WHERE COALESCE(line = pl, false)) AS repeats
FROM l GROUP BY 1, 2, 3"""

_GAP_FILL_BODY = f"""g AS (SELECT wx_station, row_idx, f21 AS temp_raw,
              f21 IS NOT NULL AND f21 NOT IN ({_FILL_CODES}) AS valid,
              row_number() OVER (PARTITION BY wx_station ORDER BY row_idx) AS pos FROM obs),
n AS (SELECT *,
        last_value(CASE WHEN valid THEN pos END IGNORE NULLS) OVER (PARTITION BY wx_station ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lp,
        last_value(CASE WHEN valid THEN temp_raw END IGNORE NULLS) OVER (PARTITION BY wx_station ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lv,
        first_value(CASE WHEN valid THEN temp_raw END IGNORE NULLS) OVER (PARTITION BY wx_station ORDER BY row_idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rv
      FROM g)"""

TEMPERATURE_GAP_FILL_MIDPOINT_SQL = "WITH " + WEATHER_CTE + ",\n" + _GAP_FILL_BODY + """
SELECT wx_station, row_idx, temp_raw,
       CASE WHEN valid THEN temp_raw WHEN lv IS NULL THEN rv WHEN rv IS NULL THEN lv ELSE (lv + rv) / 2 END AS temp_filled
FROM n"""

_HALVING = f"""list_reduce(list_prepend(lv, list_transform(range(least(pos - lp, 2100)), lambda i: rv)),
                 lambda x, r: CASE WHEN x IN ({_FILL_CODES}) THEN x ELSE (x + r) / 2 END)"""

TEMPERATURE_GAP_FILL_SQL = "WITH " + WEATHER_CTE + ",\n" + _GAP_FILL_BODY + f"""
SELECT wx_station, row_idx, temp_raw,
       CASE WHEN valid THEN temp_raw WHEN lv IS NULL THEN rv WHEN rv IS NULL THEN lv ELSE {_HALVING} END AS temp_filled
FROM n"""

DAILY_FEATURES_CTE = WEATHER_CTE + ",\n" + _GAP_FILL_BODY + f""",
filled AS (SELECT n.wx_station, n.row_idx, o.obs_date,
       CASE WHEN valid THEN temp_raw WHEN lv IS NULL THEN rv WHEN rv IS NULL THEN lv ELSE {_HALVING} END AS temp_c,
       CASE WHEN o.f32 = 999.9 THEN 0.0 ELSE o.f32 END AS rain_mm
  FROM n JOIN obs o USING (wx_station, row_idx)),
dailyw AS (SELECT wx_station, obs_date, avg(temp_c) AS temp_c, avg(rain_mm) AS rain_mm, count(*) AS readings
           FROM filled WHERE obs_date IS NOT NULL GROUP BY 1, 2)"""

DAILY_WEATHER_FEATURES_SQL = "WITH " + DAILY_FEATURES_CTE + """
SELECT wx_station, obs_date, temp_c, rain_mm, readings FROM dailyw"""

CITY_CTE = DAILY_FEATURES_CTE + """,
city AS (SELECT obs_date, avg(temp_c) AS temp_c, avg(rain_mm) AS rain_mm FROM dailyw GROUP BY 1)"""

DEMAND_WEATHER_DAILY_SQL = "WITH " + CITY_CTE + ",\n" + STATION_DAILY_SQL.replace("\nSELECT start_id AS station_id", ",\ndaily AS (SELECT start_id AS station_id", 1) + """)
SELECT d.station_id, d.trip_date, d.demand, c.temp_c, c.rain_mm FROM daily d LEFT JOIN city c ON c.obs_date = d.trip_date"""

RAINY_DAY_DEMAND_EFFECT_SQL = "WITH " + CITY_CTE + ",\n" + STATION_DAILY_SQL.replace("\nSELECT start_id AS station_id", ",\ndaily AS (SELECT start_id AS station_id", 1) + """),
j AS (SELECT d.station_id, d.demand, c.rain_mm FROM daily d JOIN city c ON c.obs_date = d.trip_date WHERE c.rain_mm IS NOT NULL)
SELECT station_id, count(*) FILTER (WHERE rain_mm = 0) AS dry_days, count(*) FILTER (WHERE rain_mm > 0) AS wet_days,
       avg(demand) FILTER (WHERE rain_mm = 0) AS dry_mean, avg(demand) FILTER (WHERE rain_mm > 0) AS wet_mean,
       CASE WHEN avg(demand) FILTER (WHERE rain_mm = 0) <> 0
            THEN avg(demand) FILTER (WHERE rain_mm > 0) / avg(demand) FILTER (WHERE rain_mm = 0) END AS ratio
FROM j GROUP BY 1"""

TEMPERATURE_BAND_DEMAND_SQL = "WITH " + CITY_CTE + ",\n" + TRIPS_CTE + """,
per_day AS (SELECT CAST(start_ts AS DATE) AS d, count(*) AS trips FROM trips WHERE start_ts IS NOT NULL GROUP BY 1),
b AS (SELECT CAST(floor(c.temp_c / 5) * 5 AS INTEGER) AS band_c, COALESCE(p.trips, 0) AS trips
      FROM city c LEFT JOIN per_day p ON p.d = c.obs_date WHERE c.temp_c IS NOT NULL)
SELECT band_c, count(*) AS days, CAST(sum(trips) AS BIGINT) AS trips, avg(trips) AS trips_per_day FROM b GROUP BY 1"""

DAILY_LINES_CTE = """dl AS (SELECT file_name, line_no, string_split_regex(trim(line), '\\s+') AS p
                            FROM daily_weather_lines WHERE trim(line) <> ''),
dv AS (SELECT file_name, line_no,
              CASE WHEN NOT isnan(TRY_CAST(p[1] AS DOUBLE)) THEN TRY_CAST(p[1] AS DOUBLE) END AS dn,
              CASE WHEN NOT isnan(TRY_CAST(p[2] AS DOUBLE)) THEN TRY_CAST(p[2] AS DOUBLE) END AS temp_c,
              CASE WHEN NOT isnan(TRY_CAST(p[3] AS DOUBLE)) THEN TRY_CAST(p[3] AS DOUBLE) END AS rain_mm FROM dl),
daily_rows AS (SELECT file_name, line_no, """ + _numdate("dn") + """ AS obs_date, temp_c, rain_mm FROM dv)"""

DAILY_WEATHER_FILE_READ_SQL = "WITH " + DAILY_LINES_CTE + """
SELECT file_name, line_no, obs_date, temp_c, rain_mm FROM daily_rows"""

MONTHLY_WEATHER_PROFILE_SQL = "WITH " + DAILY_LINES_CTE + """,
a AS (SELECT file_name, CAST(month(obs_date) AS INTEGER) AS month, count(*) AS days, avg(temp_c) AS temp_c,
             avg(rain_mm) AS rain_mm FROM daily_rows WHERE obs_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT DISTINCT file_name, CAST(r.m AS INTEGER) AS month FROM daily_weather_lines, range(1, 13) r(m))
SELECT g.file_name, g.month, COALESCE(a.days, 0) AS days, a.temp_c, a.rain_mm FROM g LEFT JOIN a USING (file_name, month)"""

STREAMING_STATION_HOURLY_DEMAND_SQL = "WITH " + DEPARTURES_CTE + """
SELECT start_id AS station_id, date_trunc('hour', start_ts) AS window_start, count(*) AS trips FROM deps GROUP BY 1, 2"""

STREAMING_ROUTE_DAILY_COUNTS_SQL = "WITH " + DEPARTURES_CTE + """
SELECT start_id AS start_station_id, end_id AS end_station_id, CAST(start_ts AS DATE) AS trip_date, count(*) AS trips
FROM deps WHERE end_id IS NOT NULL GROUP BY 1, 2, 3"""

STATION_DIRECTORY_SQL = "WITH " + TRIPS_CTE + """,
seen AS (
  SELECT start_ts AS ts, start_id AS station_id, start_name AS name,
         CASE WHEN start_lat_d <> 0 THEN start_lat_d END AS lat, CASE WHEN start_lon_d <> 0 THEN start_lon_d END AS lon
  FROM trips WHERE NOT is_header AND start_ts IS NOT NULL
  UNION ALL
  SELECT start_ts, end_id, end_name, CASE WHEN end_lat_d <> 0 THEN end_lat_d END, CASE WHEN end_lon_d <> 0 THEN end_lon_d END
  FROM trips WHERE NOT is_header AND start_ts IS NOT NULL),
s AS (SELECT * FROM seen WHERE station_id IS NOT NULL),
ids AS (SELECT station_id, min(ts) AS first_seen, max(ts) AS last_seen,
               max_by(name, struct_pack(t := ts, nm := name)) FILTER (WHERE name IS NOT NULL) AS name,
               count(DISTINCT name) AS names FROM s GROUP BY 1),
p AS (SELECT station_id, lat, lon, count(*) AS n FROM s WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL),
pp AS (SELECT station_id, min_by(lat, struct_pack(a := -n, b := lat, c := lon)) AS lat,
              min_by(lon, struct_pack(a := -n, b := lat, c := lon)) AS lon FROM p GROUP BY 1)
SELECT ids.station_id, name, names, pp.lat, pp.lon, first_seen, last_seen FROM ids LEFT JOIN pp USING (station_id)"""

TRIP_INGEST_SQL = "WITH " + TRIPS_CTE + """
SELECT file_name, duration_s AS trip_duration, start_ts AS start_time, stop_ts AS stop_time, start_id AS start_station_id,
       start_name AS start_station_name, start_lat_d AS start_lat, start_lon_d AS start_lon, end_id AS end_station_id,
       end_name AS end_station_name, end_lat_d AS end_lat, end_lon_d AS end_lon, bike AS bike_id, user_type_t AS user_type,
       birth AS birth_year, gender_i AS gender, CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month
FROM trips WHERE start_ts IS NOT NULL AND start_id IS NOT NULL"""

TRIP_STREAM_INGEST_SQL = "WITH " + TRIPS_CTE + """
SELECT file_name, start_ts AS start_time, start_id AS start_station_id, end_id AS end_station_id, duration_s AS trip_duration,
       bike AS bike_id, birth AS birth_year, gender_i AS gender
FROM trips WHERE start_ts IS NOT NULL AND start_id IS NOT NULL"""

TRIP_CALENDAR_PARTS_SQL = "WITH " + TRIPS_CTE + """
SELECT file_name, start_time AS start_raw, start_ts, CAST(year(start_ts) AS INTEGER) AS year,
       CAST(month(start_ts) AS INTEGER) AS month, CAST(day(start_ts) AS INTEGER) AS day, CAST(hour(start_ts) AS INTEGER) AS hour,
       CAST(minute(start_ts) AS INTEGER) AS minute, CAST(weekofyear(start_ts) AS INTEGER) AS iso_week,
       CAST(isodow(start_ts) < 6 AS INTEGER) AS is_weekday
FROM trips"""

WEATHER_INGEST_SQL = f"""WITH w AS (SELECT wx_station, row_idx, line, {_wfield(3)} AS f3 FROM weather_lines)
SELECT wx_station, row_idx, {_numdate('f3')} AS obs_date,
       [{', '.join(_wfield(k) for k in range(48))}] AS values
FROM w"""

DAILY_WEATHER_REFERENCE_RUNS_SQL = "WITH " + DAILY_FEATURES_CTE + """,
l AS (SELECT f.*, lag(f.row_idx) OVER w AS prev_idx, lag(day(f.obs_date)) OVER w AS prev_day
      FROM filled f WINDOW w AS (PARTITION BY wx_station ORDER BY row_idx)),
s AS (SELECT *, prev_idx IS NULL OR prev_day IS NULL OR obs_date IS NULL OR day(obs_date) <> prev_day AS start FROM l),
r AS (SELECT *, sum(CAST(start AS BIGINT)) OVER (PARTITION BY wx_station ORDER BY row_idx) AS run_no FROM s)
SELECT wx_station, arg_min(obs_date, row_idx) AS run_date, CAST(run_no AS BIGINT) AS run_no,
       avg(temp_c) FILTER (WHERE NOT (start AND run_no > 1)) AS temp_c,
       avg(rain_mm) FILTER (WHERE NOT (start AND run_no > 1)) AS rain_mm
FROM r GROUP BY wx_station, run_no"""

WEATHER_CLEAN_MATRIX_SQL = "WITH verdicts AS (" + WEATHER_COLUMN_VERDICTS_SQL.replace(_COUNT_CODES, _MATRIX_COUNT_CODES) + f"""),
cells AS (
  SELECT w.wx_station, w.row_idx, CAST(c.k AS INTEGER) AS col,
         TRY_CAST(trim(string_split(w.line, ',')[c.k + 1]) AS DOUBLE) AS v
  FROM weather_lines w, range(0, 48) c(k)),
kept AS (SELECT c.* FROM cells c JOIN verdicts d ON d.wx_station = c.wx_station AND d.col = c.col WHERE d.verdict = 'kept'),
g AS (SELECT *, v NOT IN ({_FILL_CODES}) AS valid,
             row_number() OVER (PARTITION BY wx_station, col ORDER BY row_idx) AS pos FROM kept),
n AS (SELECT *,
        last_value(CASE WHEN valid THEN pos END IGNORE NULLS) OVER (PARTITION BY wx_station, col ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lp,
        last_value(CASE WHEN valid THEN v END IGNORE NULLS) OVER (PARTITION BY wx_station, col ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lv,
        first_value(CASE WHEN valid THEN v END IGNORE NULLS) OVER (PARTITION BY wx_station, col ORDER BY row_idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rv
      FROM g),
f AS (SELECT wx_station, row_idx, col,
        CASE WHEN valid THEN v WHEN lv IS NULL THEN rv WHEN rv IS NULL THEN lv ELSE {_HALVING} END AS value FROM n),
m AS (SELECT wx_station, row_idx, list(value ORDER BY col) AS vals FROM f GROUP BY 1, 2)
SELECT w.wx_station, w.row_idx, COALESCE(m.vals, CAST([] AS DOUBLE[])) AS values
FROM weather_lines w LEFT JOIN m USING (wx_station, row_idx)"""

WEATHER_CORRELATION_SQL = WEATHER_CLEAN_MATRIX_SQL.replace(
    "\nSELECT w.wx_station, w.row_idx, COALESCE(m.vals, CAST([] AS DOUBLE[])) AS values\nFROM weather_lines w LEFT JOIN m USING (wx_station, row_idx)",
    """,
pc AS (SELECT a.wx_station, a.col AS col_a, b.col AS col_b, corr(a.value, b.value) AS c,
              min(a.value) = max(a.value) OR min(b.value) = max(b.value) AS flat
       FROM f a JOIN f b ON a.wx_station = b.wx_station AND a.row_idx = b.row_idx GROUP BY 1, 2, 3)
SELECT wx_station, col_a, col_b,
       CASE WHEN flat THEN NULL WHEN col_a = col_b THEN 1.0 ELSE c END AS corr FROM pc""")

ORACLE_SQL: dict[str, str] = {
    "station_daily_demand": STATION_DAILY_DEMAND_SQL,
    "station_daily_demand_merge": STATION_DAILY_DEMAND_SQL,
    "route_weekly_demand": ROUTE_WEEKLY_DEMAND_SQL,
    "monthly_trip_counts": MONTHLY_TRIP_COUNTS_SQL,
    "average_monthly_demand": AVERAGE_MONTHLY_DEMAND_SQL,
    "station_total_demand": STATION_TOTAL_DEMAND_SQL,
    "station_demand_features": STATION_DEMAND_FEATURES_SQL,
    "station_hourly_profile": STATION_HOURLY_PROFILE_SQL,
    "station_net_flow": STATION_NET_FLOW_SQL,
    "top_destinations": TOP_DESTINATIONS_SQL,
    "station_weekly_demand": STATION_WEEKLY_DEMAND_SQL,
    "round_trip_share": ROUND_TRIP_SHARE_SQL,
    "route_symmetry": ROUTE_SYMMETRY_SQL,
    "station_duration_stats": STATION_DURATION_STATS_SQL,
    "weekday_weekend_ratio": WEEKDAY_WEEKEND_RATIO_SQL,
    "rider_profile": RIDER_PROFILE_SQL,
    "bike_daily_usage": BIKE_DAILY_USAGE_SQL,
    "hot_station_daily_profile": HOT_STATION_DAILY_PROFILE_SQL,
    "demand_report": DEMAND_REPORT_SQL,
    "repeated_trip_lines": REPEATED_TRIP_LINES_SQL,
    "late_filed_trips": LATE_FILED_TRIPS_SQL,
    "trip_quality_report": TRIP_QUALITY_REPORT_SQL,
    "birth_year_repair": BIRTH_YEAR_REPAIR_SQL,
    "birth_year_impute": BIRTH_YEAR_IMPUTE_SQL,
    "route_cluster_join_profile": ROUTE_CLUSTER_JOIN_PROFILE_SQL,
    "route_cluster_profile_full_key": ROUTE_CLUSTER_PROFILE_FULL_KEY_SQL,
    "approx_top_routes": APPROX_TOP_ROUTES_SQL,
    "demand_train_test_split": DEMAND_TRAIN_TEST_SPLIT_SQL,
    "per_station_glm": PER_STATION_GLM_SQL,
    "demand_glm_scoring": DEMAND_GLM_SCORING_SQL,
    "station_demand_glm": STATION_DEMAND_GLM_SQL,
    "prediction_mae_by_file": PREDICTION_MAE_BY_FILE_SQL,
    "normalized_error_by_file": NORMALIZED_ERROR_BY_FILE_SQL,
    "prediction_error_report": PREDICTION_ERROR_REPORT_SQL,
    "overall_normalized_error": OVERALL_NORMALIZED_ERROR_SQL,
    "model_run_comparison": MODEL_RUN_COMPARISON_SQL,
    "prediction_file_ingest": PREDICTION_FILE_INGEST_SQL,
    "prediction_file_rows": PREDICTION_FILE_ROWS_SQL,
    "streaming_daily_weather": STREAMING_DAILY_WEATHER_SQL,
    "daily_weather_upsert": STREAMING_DAILY_WEATHER_SQL,
    "weather_column_profile": WEATHER_COLUMN_PROFILE_SQL,
    "weather_column_verdicts": WEATHER_COLUMN_VERDICTS_SQL,
    "weather_day_runs": WEATHER_DAY_RUNS_SQL,
    "weather_station_coverage": WEATHER_STATION_COVERAGE_SQL,
    "temperature_gap_fill_midpoint": TEMPERATURE_GAP_FILL_MIDPOINT_SQL,
    "temperature_gap_fill": TEMPERATURE_GAP_FILL_SQL,
    "daily_weather_features": DAILY_WEATHER_FEATURES_SQL,
    "demand_weather_daily": DEMAND_WEATHER_DAILY_SQL,
    "rainy_day_demand_effect": RAINY_DAY_DEMAND_EFFECT_SQL,
    "temperature_band_demand": TEMPERATURE_BAND_DEMAND_SQL,
    "daily_weather_file_read": DAILY_WEATHER_FILE_READ_SQL,
    "monthly_weather_profile": MONTHLY_WEATHER_PROFILE_SQL,
    "streaming_station_hourly_demand": STREAMING_STATION_HOURLY_DEMAND_SQL,
    "streaming_route_daily_counts": STREAMING_ROUTE_DAILY_COUNTS_SQL,
    "station_directory": STATION_DIRECTORY_SQL,
    "trip_ingest": TRIP_INGEST_SQL,
    "trip_stream_ingest": TRIP_STREAM_INGEST_SQL,
    "trip_calendar_parts": TRIP_CALENDAR_PARTS_SQL,
    "weather_ingest": WEATHER_INGEST_SQL,
    "daily_weather_reference_runs": DAILY_WEATHER_REFERENCE_RUNS_SQL,
    "weather_clean_matrix": WEATHER_CLEAN_MATRIX_SQL,
    "weather_correlation": WEATHER_CORRELATION_SQL,
}
