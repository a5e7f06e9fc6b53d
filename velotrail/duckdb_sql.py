"""Reference SQL (DuckDB) stating what each job returns, for testing.

Each constant is a complete DuckDB query over views named after the input
tables (``trip_messages``, ``trip_rows``, ``customer_rows``).  They spell the
rules out the direct way -- a running maximum in arrival order for lateness,
``row_number`` for ids and rankings -- so that comparing them with the Spark
jobs checks the distributed rewrites.
"""

# Distinct records of the input topic, their decoded fields and outcome.
_DECODED = r"""
WITH records AS (
    SELECT DISTINCT kafka_partition, kafka_offset, arrival_ts, key, value
    FROM trip_messages WHERE topic = 'Topic1'
),
valid AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM records
),
fields AS (
    SELECT *,
        jv IS NOT NULL AS ok_json,
        coalesce(json_type(jv) = 'OBJECT' AND json_type(jv, '$.payload') = 'OBJECT', false) AS ok_payload,
        coalesce(json_extract_string(jv, '$.payload.start_time'), '') AS st,
        coalesce(json_extract_string(jv, '$.payload.from_station_name'), '') AS fr,
        coalesce(json_extract_string(jv, '$.payload.to_station_name'), '') AS dst,
        json_extract_string(jv, '$.payload.tripduration') AS dur
    FROM valid
),
checked AS (
    SELECT *,
        regexp_full_match(st, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') AS st_blank,
        regexp_full_match(fr, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') AS fr_blank,
        regexp_full_match(dst, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') AS to_blank,
        CASE WHEN regexp_full_match(st, '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?')
             THEN TRY_CAST(regexp_replace(replace(st, 'T', ' '), '(\.\d{6})\d+', '\1') AS TIMESTAMP) END AS ts,
        coalesce(regexp_full_match(dur, '[\x00-\x20]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?[\x00-\x20]*'), false) AS dur_ok
    FROM fields
),
decoded AS (
    SELECT kafka_partition, kafka_offset, arrival_ts, value,
        CASE WHEN NOT ok_json THEN 'invalid_json'
             WHEN NOT ok_payload THEN 'missing_payload'
             WHEN st_blank OR fr_blank OR to_blank THEN 'blank_field'
             WHEN ts IS NULL OR ts < TIMESTAMP '1970-01-01 00:00:00' THEN 'bad_start_time' END AS reason,
        st AS start_time,
        CASE WHEN dur_ok THEN coalesce(TRY_CAST(regexp_replace(dur, '^[\x00-\x20]+|[dDfF]?[\x00-\x20]*$', '', 'g') AS DOUBLE), 0.0)
             ELSE 0.0 END AS tripduration,
        fr AS from_station_name, dst AS to_station_name, ts AS event_time,
        substr(st, 1, 10) AS day,
        list_filter([CASE WHEN st_blank THEN 'start_time' END, CASE WHEN fr_blank THEN 'from_station_name' END,
                     CASE WHEN to_blank THEN 'to_station_name' END], lambda x: x IS NOT NULL) AS blank_fields,
        NOT dur_ok AS unparsed,
        NOT dur_ok AND coalesce(regexp_full_match(replace(dur, ',', ''), '[\x00-\x20]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?[\x00-\x20]*'), false) AS grouped
    FROM checked
),
trips AS (SELECT * FROM decoded WHERE reason IS NULL),
marked AS (
    SELECT *, coalesce(max(event_time) OVER (ORDER BY arrival_ts, kafka_partition, kafka_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       >= CAST(day AS DATE) + INTERVAL 1 DAY, false) AS late
    FROM trips
),
kept AS (SELECT * FROM marked WHERE NOT late),
activity AS (
    SELECT day AS date, station, count(*)::BIGINT AS trip_count
    FROM (SELECT day, from_station_name AS station FROM kept
          UNION ALL SELECT day, to_station_name FROM kept)
    GROUP BY ALL
),
departures AS (SELECT day AS date, from_station_name AS station, count(*)::BIGINT AS trip_count FROM kept GROUP BY ALL),
ranked AS (
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY trip_count DESC, station)::BIGINT AS rank,
           station, trip_count FROM activity
),
avg_duration AS (
    SELECT day AS date,
           CASE WHEN isnan(avg(tripduration)) THEN 0.0 ELSE floor(avg(tripduration) * 100 + 0.5) / 100 END
               AS average_trip_duration_seconds,
           count(*)::BIGINT AS trip_count
    FROM kept GROUP BY day
),
top_start AS (
    SELECT date, station, trip_count FROM (
        SELECT *, row_number() OVER (PARTITION BY date ORDER BY trip_count DESC, station) AS r FROM departures)
    WHERE r = 1
),
top3 AS (
    SELECT date, list(struct_pack(station := station, trip_count := trip_count) ORDER BY rank) AS top_3_stations
    FROM ranked WHERE rank <= 3 GROUP BY date
),
summary AS (
    SELECT a.date, a.average_trip_duration_seconds, a.trip_count, t.station AS top_start_station,
           t.trip_count AS top_start_trip_count, s.top_3_stations
    FROM avg_duration a JOIN top_start t USING (date) JOIN top3 s USING (date)
),
first_kept AS (
    SELECT day, min((arrival_ts, kafka_partition, kafka_offset)) AS pos FROM kept GROUP BY day
),
closers AS (
    SELECT f.day, t.arrival_ts, t.kafka_partition, t.kafka_offset,
           row_number() OVER (PARTITION BY f.day ORDER BY t.arrival_ts, t.kafka_partition, t.kafka_offset) AS r
    FROM first_kept f JOIN trips t
      ON t.event_time >= CAST(f.day AS DATE) + INTERVAL 1 DAY
     AND (t.arrival_ts, t.kafka_partition, t.kafka_offset) > f.pos
),
closed AS (
    SELECT day, arrival_ts AS closing_arrival_ts, kafka_partition AS closing_partition,
           kafka_offset AS closing_offset FROM closers WHERE r = 1
)
"""

READ_INPUT_TOPIC_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, arrival_ts, key, value
FROM trip_messages WHERE topic = 'Topic1'
"""

DECODED_TRIPS_SQL = _DECODED + """
SELECT kafka_partition, kafka_offset, arrival_ts, start_time, tripduration, from_station_name,
       to_station_name, event_time, day FROM trips
"""

REJECTED_EVENTS_SQL = _DECODED + """
SELECT kafka_partition, kafka_offset, arrival_ts, value, reason FROM decoded WHERE reason IS NOT NULL
"""

MALFORMED_EVENTS_SQL = _DECODED + """
SELECT kafka_partition, kafka_offset, value FROM decoded WHERE reason IN ('invalid_json', 'missing_payload')
"""

BLANK_FIELD_TRIPS_SQL = _DECODED + """
SELECT kafka_partition, kafka_offset, blank_fields FROM decoded WHERE reason = 'blank_field'
"""

REKEYED_TRIPS_SQL = _DECODED + """
SELECT kafka_partition, kafka_offset, day AS key, start_time, tripduration, from_station_name, to_station_name
FROM trips
"""

PARSED_ENVELOPES_SQL = r"""
WITH records AS (
    SELECT DISTINCT kafka_partition, kafka_offset,
           CASE WHEN json_valid(value) THEN value END AS value
    FROM trip_messages WHERE topic = 'Topic1'
)
SELECT kafka_partition, kafka_offset,
       CASE WHEN json_type(value, '$.event_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(value, '$.event_id') AS BIGINT) END AS event_id,
       json_extract_string(value, '$.timestamp') AS timestamp,
       coalesce(json_type(value, '$.payload') = 'OBJECT', false) AS payload_present,
       CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract_string(value, '$.payload.start_time') END AS start_time,
       CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract_string(value, '$.payload.from_station_name') END AS from_station_name,
       CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract_string(value, '$.payload.to_station_name') END AS to_station_name,
       CASE WHEN json_type(value, '$.payload') = 'OBJECT' THEN json_extract_string(value, '$.payload.tripduration') END AS tripduration
FROM records
WHERE json_type(value) = 'OBJECT'
"""

LATE_TRIPS_SQL = _DECODED + """
SELECT kafka_partition, kafka_offset, arrival_ts, event_time, day FROM marked WHERE late
"""

CLOSED_DAYS_SQL = _DECODED + """
SELECT day, closing_arrival_ts, closing_partition, closing_offset FROM closed
"""

DAILY_AVG_DURATION_SQL = _DECODED + "SELECT * FROM avg_duration"

DAILY_TRIP_COUNT_SQL = _DECODED + "SELECT date, trip_count FROM avg_duration"

DAILY_STATION_DEPARTURES_SQL = _DECODED + "SELECT * FROM departures"

DAILY_STATION_ACTIVITY_SQL = _DECODED + "SELECT * FROM activity"

DAILY_TOP_START_STATION_SQL = _DECODED + "SELECT * FROM top_start"

DAILY_TOP3_STATIONS_SQL = _DECODED + "SELECT * FROM top3"

DAILY_TOP_3_RANKED_SQL = _DECODED + "SELECT * FROM ranked WHERE rank <= 3"

DAILY_TOP_10_RANKED_SQL = _DECODED + "SELECT * FROM ranked WHERE rank <= 10"

DAILY_TRIP_SUMMARY_SQL = _DECODED + "SELECT * FROM summary"

# Days stay open for two more days.
DAILY_SUMMARY_WITH_TWO_DAYS_GRACE_SQL = _DECODED.replace("INTERVAL 1 DAY", "INTERVAL 3 DAY") + """
SELECT s.*, c.closing_arrival_ts, c.closing_partition, c.closing_offset
FROM summary s LEFT JOIN closed c ON c.day = s.date
"""

# Late trips count; of trips with one trip_id, only the first to arrive does.
FIRST_ARRIVALS_SUMMARY_SQL = _DECODED.replace("kept AS (SELECT * FROM marked WHERE NOT late)", r"""
named AS (SELECT *, coalesce(json_extract_string(value, '$.payload.trip_id'), '') AS trip_id FROM trips),
kept AS (
    SELECT * FROM named QUALIFY row_number() OVER (
        PARTITION BY trip_id, CASE WHEN regexp_full_match(trip_id, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
                                   THEN (kafka_partition, kafka_offset) END
        ORDER BY arrival_ts, kafka_partition, kafka_offset) = 1
)""") + "SELECT * FROM summary"

_RESULT_MESSAGES = """
SELECT 'trip-avg-duration-by-day' AS topic, date AS key,
       to_json(struct_pack(date := date, average_trip_duration_seconds := average_trip_duration_seconds,
                           trip_count := trip_count))::VARCHAR AS value FROM summary {where}
UNION ALL
SELECT 'trip-count-by-day', date, to_json(struct_pack(date := date, trip_count := trip_count))::VARCHAR
FROM summary {where}
UNION ALL
SELECT 'trip-top-start-station-by-day', date,
       to_json(struct_pack(date := date, station := top_start_station, trip_count := top_start_trip_count))::VARCHAR
FROM summary {where}
UNION ALL
SELECT 'trip-top3-stations-by-day', date,
       to_json(struct_pack(date := date, top_3_stations := top_3_stations))::VARCHAR FROM summary {where}
"""

DAILY_RESULT_MESSAGES_SQL = _DECODED + _RESULT_MESSAGES.format(where="")

CLOSED_DAY_RESULT_MESSAGES_SQL = _DECODED + _RESULT_MESSAGES.format(
    where="WHERE date IN (SELECT day FROM closed)")

CLOSED_DAY_AVG_DURATION_SQL = _DECODED + "SELECT * FROM avg_duration WHERE date IN (SELECT day FROM closed)"

CLOSED_DAY_TRIP_COUNT_SQL = _DECODED + (
    "SELECT date, trip_count FROM avg_duration WHERE date IN (SELECT day FROM closed)")

CLOSED_DAY_TOP_START_STATION_SQL = _DECODED + "SELECT * FROM top_start WHERE date IN (SELECT day FROM closed)"

CLOSED_DAY_TOP3_STATIONS_SQL = _DECODED + "SELECT * FROM top3 WHERE date IN (SELECT day FROM closed)"

INTAKE_OUTCOME_COUNTS_SQL = _DECODED + """
, outcomes AS (
    SELECT coalesce(d.reason, CASE WHEN m.late THEN 'late' ELSE 'kept' END) AS outcome
    FROM decoded d LEFT JOIN marked m USING (kafka_partition, kafka_offset)
)
SELECT o.outcome, coalesce(c.records, 0)::BIGINT AS records
FROM (VALUES ('invalid_json'), ('missing_payload'), ('blank_field'), ('bad_start_time'), ('late'), ('kept')) o(outcome)
LEFT JOIN (SELECT outcome, count(*) AS records FROM outcomes GROUP BY outcome) c USING (outcome)
"""

UNPARSED_DURATIONS_BY_DAY_SQL = _DECODED + """
SELECT day AS date, count(*)::BIGINT AS trip_count, count_if(unparsed)::BIGINT AS unparsed,
       count_if(grouped)::BIGINT AS grouped_digits
FROM kept GROUP BY day
"""

DUPLICATE_DELIVERIES_SQL = """
WITH records AS (
    SELECT DISTINCT kafka_partition, kafka_offset, arrival_ts, key, value
    FROM trip_messages WHERE topic = 'Topic1' AND key IS NOT NULL
)
SELECT key, count(*)::BIGINT AS records,
       count(DISTINCT coalesce(value, chr(0) || 'null'))::BIGINT AS distinct_values,
       min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts
FROM records GROUP BY key HAVING count(*) >= 2
"""

TOPIC_MIRROR_GAPS_SQL = """
WITH records AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, key, value
    FROM trip_messages WHERE topic IN ('Topic1', 'Topic2')
),
per_topic AS (
    SELECT key, value, topic, count(*)::BIGINT AS copies FROM records GROUP BY ALL
)
SELECT p.key, p.value, p.topic AS present_in, p.copies
FROM per_topic p
WHERE NOT EXISTS (
    SELECT 1 FROM per_topic q
    WHERE q.topic <> p.topic AND q.key IS NOT DISTINCT FROM p.key AND q.value IS NOT DISTINCT FROM p.value)
"""

# -- CSV rows ------------------------------------------------------------------

NUMBERED_TRIP_ROWS_SQL = """
SELECT source_file, row_no, row_number() OVER (ORDER BY source_file, row_no)::BIGINT AS event_id
FROM trip_rows
"""

FIRST_200_TRIP_ROWS_SQL = """
SELECT * FROM (
    SELECT source_file, row_no, row_number() OVER (ORDER BY source_file, row_no)::BIGINT AS event_id
    FROM trip_rows)
WHERE event_id <= 200
"""

TRIP_CSV_ROWS_SQL = """
SELECT source_file, row_no, trip_id, start_time, end_time, bikeid, tripduration, from_station_id,
       from_station_name, to_station_id, to_station_name, usertype, gender, birthyear
FROM trip_rows
"""

_CSV_DECODED = r"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY source_file, row_no) AS event_id,
           coalesce(start_time, '') AS st, coalesce(from_station_name, '') AS fr,
           coalesce(to_station_name, '') AS dst, tripduration AS dur
    FROM trip_rows
),
checked AS (
    SELECT *,
        regexp_full_match(st, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') AS st_blank,
        regexp_full_match(fr, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') AS fr_blank,
        regexp_full_match(dst, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') AS to_blank,
        CASE WHEN regexp_full_match(st, '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?')
             THEN TRY_CAST(regexp_replace(replace(st, 'T', ' '), '(\.\d{6})\d+', '\1') AS TIMESTAMP) END AS ts,
        coalesce(regexp_full_match(dur, '[\x00-\x20]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?[\x00-\x20]*'), false) AS dur_ok
    FROM numbered
),
decoded AS (
    SELECT source_file, row_no, event_id,
        CASE WHEN st_blank OR fr_blank OR to_blank THEN 'blank_field'
             WHEN ts IS NULL OR ts < TIMESTAMP '1970-01-01 00:00:00' THEN 'bad_start_time' END AS reason,
        CASE WHEN dur_ok THEN coalesce(TRY_CAST(regexp_replace(dur, '^[\x00-\x20]+|[dDfF]?[\x00-\x20]*$', '', 'g') AS DOUBLE), 0.0)
             ELSE 0.0 END AS tripduration,
        fr AS from_station_name, dst AS to_station_name, ts AS event_time, substr(st, 1, 10) AS day
    FROM checked
),
marked AS (
    SELECT *, coalesce(max(event_time) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       >= CAST(day AS DATE) + INTERVAL 1 DAY, false) AS late
    FROM decoded WHERE reason IS NULL
),
kept AS (SELECT * FROM marked WHERE NOT late),
activity AS (
    SELECT day AS date, station, count(*)::BIGINT AS trip_count
    FROM (SELECT day, from_station_name AS station FROM kept UNION ALL SELECT day, to_station_name FROM kept)
    GROUP BY ALL
),
departures AS (SELECT day AS date, from_station_name AS station, count(*)::BIGINT AS trip_count FROM kept GROUP BY ALL),
ranked AS (
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY trip_count DESC, station)::BIGINT AS rank,
           station, trip_count FROM activity
),
avg_duration AS (
    SELECT day AS date,
           CASE WHEN isnan(avg(tripduration)) THEN 0.0 ELSE floor(avg(tripduration) * 100 + 0.5) / 100 END
               AS average_trip_duration_seconds,
           count(*)::BIGINT AS trip_count
    FROM kept GROUP BY day
),
top_start AS (
    SELECT date, station, trip_count FROM (
        SELECT *, row_number() OVER (PARTITION BY date ORDER BY trip_count DESC, station) AS r FROM departures)
    WHERE r = 1
),
top3 AS (
    SELECT date, list(struct_pack(station := station, trip_count := trip_count) ORDER BY rank) AS top_3_stations
    FROM ranked WHERE rank <= 3 GROUP BY date
)
"""

CSV_DAILY_SUMMARY_SQL = _CSV_DECODED + """
SELECT a.date, a.average_trip_duration_seconds, a.trip_count, t.station AS top_start_station,
       t.trip_count AS top_start_trip_count, s.top_3_stations
FROM avg_duration a JOIN top_start t USING (date) JOIN top3 s USING (date)
"""

CSV_CLOSED_DAY_SUMMARY_SQL = CSV_DAILY_SUMMARY_SQL + "WHERE a.date < (SELECT max(date) FROM avg_duration)"

CSV_REJECTED_ROWS_SQL = _CSV_DECODED + """
SELECT source_file, row_no, reason FROM decoded WHERE reason IS NOT NULL
UNION ALL
SELECT source_file, row_no, 'late' FROM marked WHERE late
"""

# -- stations and bikes ------------------------------------------------------------

_BLANK = r"regexp_full_match(coalesce({0}, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{{1680}}\x{{2000}}-\x{{2006}}\x{{2008}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{205F}}\x{{3000}}]*')"
_TIME = (r"CASE WHEN regexp_full_match({0}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{{1,9}})?)?') "
         r"THEN TRY_CAST(regexp_replace(replace({0}, 'T', ' '), '(\.\d{{6}})\d+', '\1') AS TIMESTAMP) END")

_BIKE_TRIPS = f"""
WITH timed AS (
    SELECT *, {_TIME.format("start_time")} AS starts, {_TIME.format("end_time")} AS ends FROM trip_rows
),
usable AS (
    SELECT *, row_number() OVER (PARTITION BY CASE WHEN {_BLANK.format("trip_id")} THEN (source_file, row_no::VARCHAR) ELSE ('', trip_id) END
                                 ORDER BY source_file, row_no) AS copy
    FROM timed WHERE starts >= TIMESTAMP '1970-01-01' AND ends >= TIMESTAMP '1970-01-01'
     AND NOT {_BLANK.format("from_station_id")} AND NOT {_BLANK.format("to_station_id")} AND NOT %s
),
bike_trips AS (SELECT * FROM usable WHERE copy = 1)
"""

STATION_STOCK_NEEDS_SQL = _BIKE_TRIPS % "false" + """
, moves AS (
    SELECT strftime(starts, '%Y-%m-%d') AS date, from_station_id AS station_id, starts AS moment, -1 AS change FROM bike_trips
    UNION ALL SELECT strftime(ends, '%Y-%m-%d'), to_station_id, ends, 1 FROM bike_trips
),
levels AS (SELECT *, sum(change) OVER (PARTITION BY date, station_id ORDER BY moment) AS level FROM moves)
SELECT date, station_id, count_if(change < 0)::BIGINT AS departures, count_if(change > 0)::BIGINT AS arrivals,
       greatest(0, -min(level))::BIGINT AS bikes_needed, greatest(0, max(level))::BIGINT AS docks_needed
FROM levels GROUP BY ALL
"""

BIKE_RELOCATIONS_SQL = _BIKE_TRIPS % _BLANK.format("bikeid") + """
SELECT * FROM (
    SELECT source_file, row_no, bikeid, lag(to_station_id) OVER bike AS moved_from, from_station_id AS moved_to,
           lag(ends) OVER bike AS last_seen, starts AS next_seen
    FROM bike_trips WINDOW bike AS (PARTITION BY bikeid ORDER BY starts, source_file, row_no))
WHERE moved_from <> moved_to
"""

# -- customers table -------------------------------------------------------------

CUSTOMER_ROWS_SQL = "SELECT customer_id, first_name, last_name, email FROM customer_rows"

CUSTOMER_ROWS_TWICE_SQL = """
SELECT customer_id, first_name, last_name, email FROM customer_rows
UNION ALL
SELECT customer_id, first_name, last_name, email FROM customer_rows
"""

TIDY_CUSTOMERS_SQL = r"""
WITH trimmed AS (
    SELECT customer_id, COLUMNS(['first_name', 'last_name', 'email']).regexp_replace(
        '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+$', '', 'g')
    FROM customer_rows
)
SELECT DISTINCT customer_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, nullif(lower(email), '') AS email
FROM trimmed
"""

# -- trip history and usage ----------------------------------------------------------

_OUTER_SPACE = (r"^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+"
                r"|[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+$")
_DURATION = (r"CASE WHEN regexp_full_match(replace(tripduration, ',', ''), '[\x00-\x20]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?[\x00-\x20]*') "
             r"THEN TRY_CAST(regexp_replace(replace(tripduration, ',', ''), '^[\x00-\x20]+|[dDfF]?[\x00-\x20]*$', '', 'g') AS DOUBLE) END")

_HISTORY = f"""
WITH timed AS (
    SELECT * REPLACE ({_TIME.format("start_time")} AS start_time, {_TIME.format("end_time")} AS end_time) FROM trip_rows
),
history AS (
    SELECT source_file, row_no, trip_id, start_time, end_time, bikeid, {_DURATION} AS duration_seconds, from_station_id,
           from_station_name, to_station_id, to_station_name, usertype, gender,
           CASE WHEN regexp_full_match(regexp_replace(birthyear, '{_OUTER_SPACE}', '', 'g'), '[0-9]{{4}}')
                THEN regexp_replace(birthyear, '{_OUTER_SPACE}', '', 'g')::INTEGER END AS birthyear
    FROM timed WHERE start_time >= TIMESTAMP '1970-01-01' AND end_time >= TIMESTAMP '1970-01-01'
    QUALIFY row_number() OVER (PARTITION BY CASE WHEN {_BLANK.format("trip_id")} THEN (source_file, row_no::VARCHAR) ELSE ('', trip_id) END
                               ORDER BY source_file, row_no) = 1
)
"""

TRIP_HISTORY_SQL = _HISTORY + "SELECT * FROM history"

STATION_DIRECTORY_SQL = _HISTORY + f"""
, mentions AS (
    SELECT from_station_id AS station_id, CASE WHEN NOT {_BLANK.format("from_station_name")} THEN from_station_name END AS name, start_time AS seen FROM history
    UNION ALL
    SELECT to_station_id, CASE WHEN NOT {_BLANK.format("to_station_name")} THEN to_station_name END, end_time FROM history
),
named AS (SELECT station_id, name, count(*) AS n FROM mentions WHERE name IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY n DESC, name) AS r FROM named)
SELECT station_id, any_value((SELECT name FROM ranked k WHERE k.station_id = m.station_id AND r = 1)) AS name,
       coalesce(any_value((SELECT list(name ORDER BY name) FROM ranked k WHERE k.station_id = m.station_id AND r > 1)), []) AS other_names,
       count(*) AS mentions, min(seen) AS first_seen, max(seen) AS last_seen
FROM mentions m WHERE NOT {_BLANK.format("station_id")} GROUP BY station_id
"""

RIDER_TYPE_USAGE_SQL = _HISTORY + f"""
, rides AS (
    SELECT CASE WHEN NOT {_BLANK.format("usertype")} THEN usertype END AS rider, isodow(start_time)::INTEGER AS day, hour(start_time)::INTEGER AS h,
           duration_seconds, coalesce(from_station_id = to_station_id AND NOT {_BLANK.format("from_station_id")}, false) AS round_trip
    FROM history
)
SELECT rider AS usertype, day AS weekday, h AS hour, count(*) AS trips, median(duration_seconds) AS median_duration_seconds,
       count(*) FILTER (round_trip) AS round_trips
FROM rides GROUP BY GROUPING SETS ((rider, day, h), (rider, day), (rider))
"""

FLEET_USE_BY_HOUR_SQL = _HISTORY + """
, rides AS (SELECT start_time AS s, end_time AS e FROM history WHERE end_time > start_time),
ride_hours AS (
    SELECT s, e, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h FROM rides
),
-- The most rides are under way when one has just begun, or when the hour begins.
instants AS (SELECT DISTINCT h, greatest(s, h) AS at FROM ride_hours),
levels AS (SELECT i.h, i.at, count(*) AS level FROM instants i JOIN ride_hours r ON r.h = i.h AND r.s <= i.at AND r.e > i.at GROUP BY ALL),
peaks AS (SELECT h, max(level) AS peak FROM levels GROUP BY h)
SELECT h AS hour_start, count(*) FILTER (s >= h) AS rides_started, any_value(peak) AS peak_rides,
       sum(epoch_us(least(e, h + INTERVAL 1 HOUR)) - epoch_us(greatest(s, h))) / 3600000000.0 AS ride_hours
FROM ride_hours JOIN peaks USING (h) GROUP BY h
"""
