"""Reference SQL for the table-level queries, in the DuckDB dialect.

Each constant states what one query returns as plain SQL over the tables
registered as views under their own names (``access_raw``, ``access_tsv``,
``access_clean``, ``ip_ranges``, ``day_video_topn_stat``,
``day_city_video_topn_stat``, ``people_lines``).  They are written from the
definitions of the results - a brute-force range join, explicit date
arithmetic, full sorts - rather than from the Spark plans, so the tests compare
two independent formulations.  Local time is UTC+8 (no daylight saving).
"""

REPORT_DAY = "20240310"

# Raw lines split at single spaces with empty tokens at the end dropped.
_RAW_TOKENS = r"""
raw_tok AS (
  SELECT file, line_no, value,
    CASE WHEN value = '' THEN ['']
         WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS tok
  FROM access_raw
),
raw_fields AS (
  SELECT file, line_no, value,
    CASE WHEN len(tok) >= 12 THEN tok[1] END AS ip,
    CASE WHEN len(tok) >= 12 THEN tok[4] || ' ' || tok[5] END AS time,
    CASE WHEN len(tok) >= 12 THEN tok[10] END AS traffic,
    CASE WHEN len(tok) >= 12 THEN replace(tok[12], '"', '') END AS url,
    CASE WHEN len(tok) < 12 THEN 'short_line' END AS reject_reason
  FROM raw_tok
)"""

# Bracketed log time to local UTC+8 text, 1970-01-01 08:00:00 when unreadable.
_RAW_TIMES = r"""
rt_b AS (
  SELECT *, strpos(time, '[') AS o,
    CASE WHEN strpos(reverse(time), ']') > 0 THEN length(time) - strpos(reverse(time), ']') + 1 END AS c
  FROM raw_fields WHERE reject_reason IS NULL
),
rt_i AS (
  SELECT *, CASE WHEN c > o THEN substr(time, o + 1, c - o - 1) END AS inner_text FROM rt_b
),
rt_p AS (
  SELECT *,
    regexp_full_match(coalesce(inner_text, ''), '\d{1,2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}') AS shaped,
    regexp_extract(inner_text, '^(\d{1,2})/', 1) AS g_day,
    regexp_extract(inner_text, '^\d{1,2}/([A-Za-z]{3})/', 1) AS g_mon,
    regexp_extract(inner_text, '/(\d{4}):', 1) AS g_year,
    regexp_extract(inner_text, ':(\d{2}:\d{2}:\d{2}) ', 1) AS g_clock,
    regexp_extract(inner_text, ' ([+-])\d{4}$', 1) AS g_sign,
    regexp_extract(inner_text, ' [+-](\d{2})\d{2}$', 1) AS g_oh,
    regexp_extract(inner_text, ' [+-]\d{2}(\d{2})$', 1) AS g_om
  FROM rt_i
),
rt_t AS (
  SELECT *,
    CASE WHEN shaped THEN try_cast(
      g_year || '-' || lpad(CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], g_mon) AS VARCHAR), 2, '0')
      || '-' || lpad(g_day, 2, '0') || ' ' || g_clock AS TIMESTAMP) END AS wall
  FROM rt_p
),
raw_times AS (
  SELECT file, line_no, value, ip, time, traffic, url,
    strftime(coalesce(
      wall - to_minutes(CAST((CASE WHEN g_sign = '-' THEN -1 ELSE 1 END) * (coalesce(try_cast(g_oh AS INT), 0) * 60 + coalesce(try_cast(g_om AS INT), 0)) AS BIGINT))
        + INTERVAL 8 HOUR,
      TIMESTAMP '1970-01-01 08:00:00'), '%Y-%m-%d %H:%M:%S') AS log_time
  FROM rt_t
)"""

# Formatted lines split at tabs with empty fields at the end dropped.
_TSV_FIELDS = r"""
tsv_tok AS (
  SELECT file, line_no, value,
    CASE WHEN value = '' THEN ['']
         WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f
  FROM access_tsv
),
tsv AS (
  SELECT file, line_no, value, f[1] AS time, f[2] AS url, f[3] AS traffic, f[4] AS ip,
    CAST(len(f) AS INTEGER) AS n_fields
  FROM tsv_tok
)"""


def _typed(source: str) -> str:
    """CTEs classifying the rows of ``source`` (columns time, url, traffic, ip)."""
    return rf"""
ty_a AS (
  SELECT *,
    strpos(url, 'http://www.example.com/') - 1 + 23 AS start0,
    regexp_full_match(traffic, '[+-]?[0-9]+') AND try_cast(traffic AS BIGINT) IS NOT NULL AS traffic_ok
  FROM {source}
),
ty_b AS (
  SELECT *, split_part(substr(url, start0 + 1), '?', 1) AS path FROM ty_a
),
ty_c AS (
  SELECT *,
    CASE WHEN path = '' THEN ['']
         WHEN regexp_replace(path, '/+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(path, '/+$', ''), '/') END AS segs
  FROM ty_b
),
ty_d AS (
  SELECT *,
    len(segs) >= 2 AS two,
    CASE WHEN regexp_full_match(coalesce(segs[2], ''), '[+-]?[0-9]+') THEN try_cast(segs[2] AS BIGINT) END AS id_num
  FROM ty_c
),
typed AS (
  SELECT *,
    CASE WHEN NOT traffic_ok THEN 'bad_traffic'
         WHEN start0 > length(url) THEN 'short_url'
         WHEN two AND id_num IS NULL THEN 'bad_id'
         WHEN length(time) < 10 THEN 'short_time'
         WHEN contains(url, 'null') THEN 'null_in_url' END AS reason,
    CASE WHEN two THEN segs[1] ELSE '' END AS t_type,
    CASE WHEN two THEN id_num ELSE 0 END AS t_id,
    replace(substr(time, 1, 10), '-', '') AS t_dt
  FROM ty_d
)"""


# IPv4 text to number, NULL when not dotted IPv4 with octets 0..255.
_IP_NUMBER = r"""
CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}')
      AND CAST(split_part({ip}, '.', 1) AS BIGINT) <= 255 AND CAST(split_part({ip}, '.', 2) AS BIGINT) <= 255
      AND CAST(split_part({ip}, '.', 3) AS BIGINT) <= 255 AND CAST(split_part({ip}, '.', 4) AS BIGINT) <= 255
     THEN CAST(split_part({ip}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({ip}, '.', 2) AS BIGINT) * 65536
        + CAST(split_part({ip}, '.', 3) AS BIGINT) * 256 + CAST(split_part({ip}, '.', 4) AS BIGINT) END"""


def _ip_number(column: str) -> str:
    return _IP_NUMBER.format(ip=column)


_FILTERED = """
filtered AS (
  SELECT * FROM tsv
  WHERE (contains(url, 'code') OR contains(url, 'article') OR contains(url, 'video')) AND n_fields = 4
)"""

_OUTCOMES = """
outcomes AS (
  SELECT file, line_no, value,
    CASE WHEN url IS NULL OR NOT (contains(url, 'code') OR contains(url, 'article') OR contains(url, 'video')) THEN 'no_keyword'
         WHEN n_fields <> 4 THEN 'field_count'
         ELSE coalesce(reason, 'kept') END AS outcome
  FROM typed
)"""

# Typed rows of the filtered formatted log, city from a brute-force range join.
_TYPED_RECORDS = f"""
WITH {_TSV_FIELDS}, {_FILTERED}, {_typed("filtered")},
located AS (
  SELECT typed.*, {_ip_number("typed.ip")} AS ipnum FROM typed
),
records AS (
  SELECT l.file, l.line_no,
    CASE WHEN reason IS NULL THEN l.url END AS url,
    CASE WHEN reason IS NULL THEN t_type END AS cmsType,
    CASE WHEN reason IS NULL THEN t_id END AS cmsId,
    CASE WHEN reason IS NULL THEN CAST(l.traffic AS BIGINT) END AS traffic,
    CASE WHEN reason IS NULL THEN l.ip END AS ip,
    CASE WHEN reason IS NULL THEN (CASE WHEN r.ip_start IS NOT NULL THEN r.city ELSE 'unknown' END) END AS city,
    CASE WHEN reason IS NULL THEN l.time END AS time,
    CASE WHEN reason IS NULL THEN t_dt END AS dt,
    reason AS reject_reason
  FROM located l LEFT JOIN ip_ranges r ON l.ipnum BETWEEN r.ip_start AND r.ip_end
)"""

EXTRACT_ACCESS_FIELDS = f"""
WITH {_RAW_TOKENS}
SELECT file, line_no, ip, time, traffic, url, reject_reason FROM raw_fields
"""

NORMALIZE_LOG_TIME = f"""
WITH {_RAW_TOKENS}, {_RAW_TIMES}
SELECT file, line_no, time AS raw_time, log_time FROM raw_times
"""

FORMATTED_LOG = f"""
WITH {_RAW_TOKENS}, {_RAW_TIMES}
SELECT file, line_no, log_time AS time, url, traffic, ip FROM raw_times
"""

READ_FORMATTED_LOG = f"""
WITH {_TSV_FIELDS}
SELECT file, line_no, time, url, traffic, ip, n_fields FROM tsv
"""

FILTER_CONTENT_URLS = f"""
WITH {_TSV_FIELDS}
SELECT file, line_no, time, url, traffic, ip, n_fields FROM tsv
WHERE contains(url, 'code') OR contains(url, 'article') OR contains(url, 'video')
"""

FILTER_FIELD_COUNT = f"""
WITH {_TSV_FIELDS}
SELECT file, line_no, time, url, traffic, ip, n_fields FROM tsv WHERE n_fields = 4
"""

CLASSIFY_CONTENT = f"""
WITH {_TSV_FIELDS}, {_FILTERED}, {_typed("filtered")},
cls AS (
  SELECT file, line_no, url,
    CASE WHEN start0 > length(url) THEN 'short_url' WHEN two AND id_num IS NULL THEN 'bad_id' END AS reject_reason,
    t_type, t_id
  FROM typed
)
SELECT file, line_no, url,
  CASE WHEN reject_reason IS NULL THEN t_type END AS cmsType,
  CASE WHEN reject_reason IS NULL THEN t_id END AS cmsId,
  reject_reason
FROM cls
"""

DERIVE_DAY = f"""
WITH {_TSV_FIELDS}, {_FILTERED}
SELECT file, line_no, time,
  CASE WHEN length(time) >= 10 THEN replace(substr(time, 1, 10), '-', '') END AS dt,
  CASE WHEN length(time) < 10 THEN 'short_time' END AS reject_reason
FROM filtered
"""

TYPE_ACCESS_RECORDS = f"""
{_TYPED_RECORDS}
SELECT * FROM records
"""

CLEAN_ROWS = f"""
{_TYPED_RECORDS}
SELECT url, cmsType, cmsId, traffic, ip, city, time, dt FROM records WHERE reject_reason IS NULL
"""

REJECT_SUMMARY = f"""
WITH {_TSV_FIELDS}, {_typed("tsv")}, {_OUTCOMES}
SELECT outcome, count(*) AS lines FROM outcomes GROUP BY outcome
"""

LINE_ACCOUNTING = f"""
WITH {_TSV_FIELDS}, {_typed("tsv")}, {_OUTCOMES}
SELECT file, count(*) AS lines,
  count(*) FILTER (WHERE outcome = 'kept') AS kept,
  count(*) FILTER (WHERE outcome IN ('no_keyword', 'field_count')) AS filtered,
  count(*) FILTER (WHERE outcome NOT IN ('kept', 'no_keyword', 'field_count')) AS rejected
FROM outcomes GROUP BY file
"""

QUARANTINE_REJECTED_LINES = f"""
WITH {_TSV_FIELDS}, {_typed("tsv")}, {_OUTCOMES}
SELECT file, line_no, value, outcome AS reason FROM outcomes
WHERE outcome NOT IN ('kept', 'no_keyword', 'field_count')
"""

ENRICH_IP_CITY = f"""
WITH located AS (
  SELECT url, ip, time, {_ip_number("ip")} AS ipnum FROM access_clean
)
SELECT l.url, l.ip, l.time, CASE WHEN r.ip_start IS NOT NULL THEN r.city ELSE 'unknown' END AS region
FROM located l LEFT JOIN ip_ranges r ON l.ipnum BETWEEN r.ip_start AND r.ip_end
"""

IP_RANGE_VALIDATION = r"""
WITH rng AS (SELECT row_number() OVER () AS rid, ip_start, ip_end, city FROM ip_ranges),
overlap AS (
  SELECT DISTINCT a.rid, a.ip_start, a.ip_end, a.city, 'overlap' AS issue
  FROM rng a JOIN rng b ON a.rid <> b.rid
   AND a.ip_start <= a.ip_end AND b.ip_start <= b.ip_end
   AND a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
),
single AS (
  SELECT rid, ip_start, ip_end, city, 'inverted' AS issue FROM rng WHERE ip_end < ip_start
  UNION ALL SELECT rid, ip_start, ip_end, city, 'out_of_bounds' FROM rng
    WHERE ip_start < 0 OR ip_end < 0 OR ip_start > 4294967295 OR ip_end > 4294967295
  UNION ALL SELECT rid, ip_start, ip_end, city, 'null_city' FROM rng WHERE city IS NULL
  UNION ALL SELECT rid, ip_start, ip_end, city, 'empty_city' FROM rng WHERE trim(city, ' ') = ''
  UNION ALL SELECT rid, ip_start, ip_end, city, 'padded_city' FROM rng
    WHERE trim(city, ' ') <> '' AND trim(city, ' ') <> city
)
SELECT ip_start, ip_end, city, issue FROM single
UNION ALL SELECT ip_start, ip_end, city, issue FROM overlap
"""

SELECT_DAY_AND_TYPE = f"""
SELECT url, cmsType, cmsId, traffic, ip, city, time, dt FROM access_clean
WHERE dt = '{REPORT_DAY}' AND cmsType = 'video'
"""

DAILY_CONTENT_HITS = f"""
SELECT dt, cmsId, count(*) AS times FROM access_clean
WHERE dt = '{REPORT_DAY}' AND cmsType = 'video' GROUP BY dt, cmsId
"""

QUERY_ACCESS_LOGS = DAILY_CONTENT_HITS

DAILY_CITY_HITS = f"""
SELECT dt, city, cmsId, count(*) AS times FROM access_clean
WHERE dt = '{REPORT_DAY}' AND cmsType = 'video' GROUP BY dt, city, cmsId
"""

RANK_WITHIN_CITY = f"""
WITH h AS ({DAILY_CITY_HITS})
SELECT dt, city, cmsId, times,
  CAST((SELECT count(*) FROM h h2 WHERE h2.dt = h.dt AND h2.city IS NOT DISTINCT FROM h.city AND h2.times > h.times) + 1 AS INTEGER) AS times_rank
FROM h
"""

TOP_CONTENT_PER_CITY = f"""
WITH r AS ({RANK_WITHIN_CITY})
SELECT dt, city, cmsId, times, times_rank FROM r WHERE times_rank <= 5
"""

CITY_RANK_CHANGES = """
WITH h AS (
  SELECT dt, city, cmsId, count(*) AS times FROM access_clean
  WHERE dt IN ('20240310', '20240309') AND cmsType = 'video' GROUP BY dt, city, cmsId
),
r AS (
  SELECT h.*, CAST(rank() OVER (PARTITION BY dt, city ORDER BY times DESC) AS INTEGER) AS times_rank FROM h
),
t AS (SELECT city, cmsId, times_rank FROM r WHERE dt = '20240310' AND times_rank <= 5),
p AS (SELECT city, cmsId, times_rank AS prev_rank FROM r WHERE dt = '20240309' AND times_rank <= 5)
SELECT '20240310' AS dt,
  CASE WHEN t.times_rank IS NOT NULL THEN t.city ELSE p.city END AS city,
  coalesce(t.cmsId, p.cmsId) AS cmsId, t.times_rank, p.prev_rank,
  CASE WHEN p.prev_rank IS NULL THEN 'entered' WHEN t.times_rank IS NULL THEN 'left' ELSE 'stayed' END AS change
FROM t FULL OUTER JOIN p ON t.city IS NOT DISTINCT FROM p.city AND t.cmsId = p.cmsId
"""

TOP_CONTENT = f"""
WITH h AS ({DAILY_CONTENT_HITS})
SELECT dt, cmsId, times, CAST(row_number() OVER (ORDER BY times DESC, cmsId ASC) AS INTEGER) AS position FROM h
"""

BACKFILL_DAILY_REPORTS = """
SELECT dt, cmsId, count(*) AS times FROM access_clean WHERE cmsType = 'video' GROUP BY dt, cmsId
"""

BACKFILL_CITY_RANKINGS = """
WITH h AS (
  SELECT dt, city, cmsId, count(*) AS times FROM access_clean WHERE cmsType = 'video' GROUP BY dt, city, cmsId
),
r AS (SELECT h.*, CAST(rank() OVER (PARTITION BY dt, city ORDER BY times DESC) AS INTEGER) AS times_rank FROM h)
SELECT dt, city, cmsId, times, times_rank FROM r WHERE times_rank <= 5
"""

DAILY_HITS_BY_TYPE = """
SELECT dt, cmsType, count(*) AS hits, count(DISTINCT cmsId) AS ids FROM access_clean GROUP BY dt, cmsType
"""

CITY_DAILY_HITS = """
SELECT dt, city, count(*) AS hits, count(DISTINCT cmsId) AS videos FROM access_clean
WHERE cmsType = 'video' GROUP BY dt, city
"""

DAILY_TRAFFIC_BYTES = """
SELECT dt, cmsType, CAST(sum(traffic) AS BIGINT) AS bytes, count(*) AS hits, max(traffic) AS max_bytes
FROM access_clean GROUP BY dt, cmsType
"""

DAILY_UNIQUE_VISITORS = """
SELECT dt, cmsId, count(*) AS hits, count(DISTINCT ip) AS visitors FROM access_clean
WHERE cmsType = 'video' GROUP BY dt, cmsId
"""

HOT_IP_REPORT = """
WITH per AS (SELECT dt, ip, count(*) AS hits FROM access_clean GROUP BY dt, ip),
tot AS (SELECT dt, count(*) AS n FROM access_clean GROUP BY dt),
ranked AS (SELECT per.*, CAST(rank() OVER (PARTITION BY dt ORDER BY hits DESC) AS INTEGER) AS ip_rank FROM per)
SELECT ranked.dt, ip, hits, ip_rank, hits / n AS share FROM ranked JOIN tot USING (dt) WHERE ip_rank <= 10
"""

HOURLY_CONTENT_HITS = r"""
SELECT dt, CAST(substr(time, 12, 2) AS INTEGER) AS hour, cmsType, count(*) AS hits
FROM access_clean
WHERE regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND time <> '1970-01-01 08:00:00'
GROUP BY 1, 2, 3
"""

SESSIONIZE_IP_VISITS = r"""
WITH v AS (
  SELECT ip, time, cmsType, cmsId, epoch(try_cast(time AS TIMESTAMP)) AS s FROM access_clean
  WHERE regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND time <> '1970-01-01 08:00:00'
    AND try_cast(time AS TIMESTAMP) IS NOT NULL
),
g AS (
  SELECT *, s - lag(s) OVER (PARTITION BY ip ORDER BY s) AS gap FROM v
),
n AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
    OVER (PARTITION BY ip ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g
)
SELECT ip, min(time) AS start_time, max(time) AS end_time, count(*) AS hits,
  count(DISTINCT (cmsType, cmsId)) AS contents
FROM n GROUP BY ip, visit
"""

TOP_CONTENT_ALL_DAYS = """
WITH per AS (
  SELECT cmsId, count(*) AS times, count(DISTINCT dt) AS days FROM access_clean WHERE cmsType = 'video' GROUP BY cmsId
),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY times DESC) AS INTEGER) AS times_rank FROM per)
SELECT cmsId, times, times_rank, days FROM ranked WHERE times_rank <= 10
"""

REPORT_RECONCILIATION = """
WITH fresh AS (SELECT dt, cmsId, count(*) AS new_times FROM access_clean WHERE cmsType = 'video' GROUP BY dt, cmsId),
kept AS (SELECT dt, cms_id AS cmsId, max(times) AS stored_times, count(*) AS copies FROM day_video_topn_stat GROUP BY dt, cms_id),
days AS (SELECT DISTINCT dt FROM fresh INTERSECT SELECT DISTINCT dt FROM kept),
j AS (
  SELECT coalesce(f.dt, k.dt) AS dt, coalesce(f.cmsId, k.cmsId) AS cmsId, f.new_times, k.stored_times,
    coalesce(k.copies, 0) AS copies
  FROM (SELECT * FROM fresh WHERE dt IN (SELECT dt FROM days)) f
  FULL OUTER JOIN (SELECT * FROM kept WHERE dt IN (SELECT dt FROM days)) k
    ON f.dt = k.dt AND f.cmsId = k.cmsId
)
SELECT dt, cmsId, new_times, stored_times, copies FROM j
WHERE NOT (copies = 1 AND stored_times IS NOT DISTINCT FROM new_times)
"""

MOBILE_TYPE_HITS = """
SELECT dt, cmsType, count(*) AS hits, count(DISTINCT cmsId) AS ids FROM access_clean
WHERE cmsType IN ('ideo', 'ode', 'rticle') GROUP BY dt, cmsType
"""

UNKNOWN_CITY_REPORT = """
SELECT dt, count(*) AS rows,
  count(*) FILTER (WHERE city IS NULL OR city = 'unknown' OR trim(city, ' ') = '') AS unknown_rows,
  count(*) FILTER (WHERE city IS NULL OR city = 'unknown' OR trim(city, ' ') = '') / count(*) AS unknown_share
FROM access_clean GROUP BY dt
"""

DAY_PARTITION_INVENTORY = """
SELECT dt, count(*) AS rows, count(DISTINCT (cmsType, cmsId)) AS ids, min(time) AS first_time, max(time) AS last_time
FROM access_clean GROUP BY dt
"""

REPEATED_CLEAN_ROWS = """
SELECT url, cmsType, cmsId, traffic, ip, city, time, dt, count(*) AS copies
FROM access_clean GROUP BY ALL HAVING count(*) > 1
"""

VIDEO_HITS_TREND = """
WITH per AS (
  SELECT cmsId, CAST(date_diff('day', DATE '2024-03-01', strptime(dt, '%Y%m%d')::DATE) AS INTEGER) AS d, count(*) AS y
  FROM access_clean
  WHERE cmsType = 'video' AND dt BETWEEN '20240301' AND '20240314' AND length(dt) = 8
  GROUP BY cmsId, dt
),
active AS (SELECT cmsId, count(*) AS days_active, sum(y) AS total FROM per GROUP BY cmsId HAVING count(*) >= 3),
grid AS (
  SELECT a.cmsId, g.d, coalesce(p.y, 0) AS y
  FROM active a CROSS JOIN range(14) g(d) LEFT JOIN per p ON p.cmsId = a.cmsId AND p.d = g.d
)
SELECT grid.cmsId, regr_slope(y, d) AS slope, regr_intercept(y, d) AS intercept,
  any_value(a.days_active) AS days_active, CAST(any_value(a.total) AS BIGINT) AS total
FROM grid JOIN active a USING (cmsId) GROUP BY grid.cmsId
"""

LATE_LINE_REPORT = f"""
WITH {_RAW_TOKENS}, {_RAW_TIMES},
lt AS (
  SELECT *, regexp_extract(regexp_extract(file, '([^/]*)$', 1), '^([0-9]{{10}})', 1) AS stamp
  FROM raw_times WHERE log_time <> '1970-01-01 08:00:00'
),
lh AS (
  SELECT *, epoch(CAST(log_time AS TIMESTAMP)) AS ls,
    CASE WHEN stamp <> '' THEN epoch(try_strptime(stamp, '%Y%m%d%H')) END AS fs
  FROM lt
)
SELECT replace(substr(log_time, 1, 10), '-', '') AS dt, count(*) AS lines,
  count(*) FILTER (WHERE ls < fs) AS late_lines,
  CAST(max(CASE WHEN ls < fs THEN floor((fs - ls) / 3600) END) AS BIGINT) AS max_delay_hours
FROM lh GROUP BY 1
"""

REDELIVERED_LINES = """
SELECT file, line_no, min(value) AS value, count(*) AS copies FROM access_raw GROUP BY file, line_no HAVING count(*) > 1
"""

REFERRER_HOST_HITS = rf"""
WITH {_RAW_TOKENS}, {_RAW_TIMES}
SELECT replace(substr(log_time, 1, 10), '-', '') AS dt,
  regexp_extract(url, '^https?://([^/?#]*)', 1) AS host,
  count(*) AS lines,
  count(*) FILTER (WHERE contains(url, 'code') OR contains(url, 'article') OR contains(url, 'video')) AS content_lines
FROM raw_times WHERE starts_with(url, 'http://') OR starts_with(url, 'https://')
GROUP BY 1, 2
"""

DAILY_STATUS_CODES = rf"""
WITH {_RAW_TOKENS}, {_RAW_TIMES}, s AS (
  SELECT replace(substr(log_time, 1, 10), '-', '') AS dt,
    string_split(regexp_replace(value, ' +$', ''), ' ')[9] AS status, count(*) AS lines
  FROM raw_times GROUP BY 1, 2
)
SELECT dt, status, lines, lines / sum(lines) OVER (PARTITION BY dt) AS share FROM s
"""

READ_DELIMITED = r"""
WITH t AS (
  SELECT value,
    CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM people_lines WHERE value <> ''
)
SELECT split_part(value, ',', 1) AS name,
  CASE WHEN len(f) >= 2 THEN regexp_replace(f[2], '^[ \t]+|[ \t]+$', '', 'g') END AS age
FROM t
"""

# Raw log lines through formatting and cleaning, without writing text.
_RAW_CLEAN = f"""
WITH {_RAW_TOKENS}, {_RAW_TIMES},
rejoined AS (
  SELECT file, line_no, log_time || chr(9) || coalesce(url, '') || chr(9) || coalesce(traffic, '') || chr(9) || coalesce(ip, '') AS value
  FROM raw_times
),
tsv_tok AS (
  SELECT file, line_no, value,
    CASE WHEN value = '' THEN ['']
         WHEN regexp_replace(value, '\\t+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, '\\t+$', ''), chr(9)) END AS f
  FROM rejoined
),
tsv AS (
  SELECT file, line_no, value, f[1] AS time, f[2] AS url, f[3] AS traffic, f[4] AS ip, CAST(len(f) AS INTEGER) AS n_fields
  FROM tsv_tok
),
{_FILTERED}, {_typed("filtered")},
located AS (SELECT typed.*, {_ip_number("typed.ip")} AS ipnum FROM typed WHERE reason IS NULL),
clean AS (
  SELECT l.url, t_type AS cmsType, t_id AS cmsId, CAST(l.traffic AS BIGINT) AS traffic, l.ip,
    CASE WHEN r.ip_start IS NOT NULL THEN r.city ELSE 'unknown' END AS city, l.time, t_dt AS dt,
    l.file AS src_file, l.line_no AS src_line
  FROM located l LEFT JOIN ip_ranges r ON l.ipnum BETWEEN r.ip_start AND r.ip_end
)"""

RAW_TO_CLEAN_JOB = f"""
{_RAW_CLEAN}
SELECT url, cmsType, cmsId, traffic, ip, city, time, dt FROM clean
"""

# Raw lines cleaned, keeping the raw file each clean row came from.
RAW_CLEAN_ROWS_WITH_FILE = f"""
{_RAW_CLEAN}
SELECT url, cmsType, cmsId, traffic, ip, city, time, dt, src_file FROM clean
"""

RAW_LOG_DAILY_REPORT = f"""
{_RAW_CLEAN}
SELECT dt, cmsId, count(*) AS times,
  CAST(row_number() OVER (ORDER BY count(*) DESC, cmsId ASC) AS INTEGER) AS position
FROM clean WHERE dt = '{REPORT_DAY}' AND cmsType = 'video' GROUP BY dt, cmsId
"""

# Address and local log time of every raw line with enough tokens.
RAW_LINE_TIMES = f"""
WITH {_RAW_TOKENS}, {_RAW_TIMES}
SELECT file, line_no, ip, log_time FROM raw_times
"""

CRAWLER_VIDEO_HITS = f"""
{_RAW_CLEAN},
agents AS (
  SELECT DISTINCT file, line_no, lower(regexp_extract(value, '^(?:[^ ]* ){{12}}(.*)$', 1)) AS agent FROM access_raw
)
SELECT dt, cmsId, count(*) AS times,
  count(*) FILTER (WHERE contains(agent, 'bot') OR contains(agent, 'crawl') OR contains(agent, 'spider')) AS crawler_times
FROM clean JOIN agents ON file = src_file AND line_no = src_line WHERE cmsType = 'video' GROUP BY dt, cmsId
"""

# Paths are cut and split here, where the library uses one pattern.
ANY_HOST_VIDEO_HITS = f"""
WITH {_TSV_FIELDS}, {_FILTERED},
usable AS (
  SELECT * FROM filtered WHERE regexp_full_match(traffic, '[+-]?[0-9]+') AND try_cast(traffic AS BIGINT) IS NOT NULL
    AND length(time) >= 10 AND NOT contains(url, 'null')
),
pages AS (
  SELECT time, regexp_extract(url, '^https?://([^/?#]*)', 1) AS host, regexp_replace(url, '^https?://[^/?#]*', '') AS path
  FROM usable WHERE starts_with(url, 'http://') OR starts_with(url, 'https://')
  UNION ALL SELECT time, '', url FROM usable WHERE starts_with(url, '/')
),
parts AS (
  SELECT time, host, string_split(regexp_replace(regexp_extract(path, '^[^?#]*'), '^/', ''), '/') AS p FROM pages
)
SELECT replace(substr(time, 1, 10), '-', '') AS dt, host, try_cast(p[2] AS BIGINT) AS cmsId, count(*) AS times
FROM parts WHERE p[1] = 'video' AND regexp_full_match(p[2], '[+-]?[0-9]+') AND try_cast(p[2] AS BIGINT) IS NOT NULL
GROUP BY ALL
"""

# Rows with the number of their visit, over whole addresses.
_VISIT_ROWS = SESSIONIZE_IP_VISITS[: SESSIONIZE_IP_VISITS.rindex("SELECT ip, min(time)")]

NEXT_VIDEO_REPORT = f"""
{_VISIT_ROWS},
o AS (
  SELECT cmsId, lead(cmsId) OVER (PARTITION BY ip, visit ORDER BY s, cmsId) AS next_id FROM n WHERE cmsType = 'video'
),
c AS (SELECT cmsId, next_id, count(*) AS times FROM o WHERE next_id <> cmsId GROUP BY cmsId, next_id)
SELECT *, CAST(rank() OVER (PARTITION BY cmsId ORDER BY times DESC) AS INTEGER) AS times_rank FROM c
"""

LANDING_CONTENT_REPORT = f"""
{_VISIT_ROWS},
l AS (
  SELECT ip, visit, cmsType, cmsId, row_number() OVER (PARTITION BY ip, visit ORDER BY s, cmsType, cmsId) AS place,
    count(*) OVER (PARTITION BY ip, visit) = count(*) OVER (PARTITION BY ip, visit, cmsType, cmsId) AS bounce
  FROM n
)
SELECT cmsType, cmsId, count(*) AS visits, count(*) FILTER (WHERE bounce) AS bounces,
  count(*) FILTER (WHERE bounce) / count(*) AS bounce_share
FROM l WHERE place = 1 GROUP BY cmsType, cmsId
"""

_CALENDAR_DAYS = r"""
d AS (
  SELECT *, try_strptime(dt, '%Y%m%d')::DATE AS day FROM access_clean
  WHERE regexp_full_match(dt, '\d{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL AND dt <> '19700101'
)"""

VISITOR_RETENTION = f"""
WITH {_CALENDAR_DAYS},
f AS (SELECT ip, day, min(day) OVER (PARTITION BY ip) AS first FROM d),
c AS (SELECT first, CAST(day - first AS INTEGER) AS days_later, count(DISTINCT ip) AS visitors FROM f GROUP BY ALL)
SELECT strftime(first, '%Y%m%d') AS first_dt, days_later, visitors,
  visitors / (SELECT count(DISTINCT ip) FROM f WHERE f.first = c.first) AS share
FROM c
"""

# Exact numbers, to which the estimates are compared.
WEEKLY_UNIQUE_VISITORS = f"""
WITH {_CALENDAR_DAYS}, v AS (SELECT * FROM d WHERE cmsType = 'video'), e AS (SELECT DISTINCT day AS last FROM v)
SELECT strftime(last, '%Y%m%d') AS last_dt, cmsId, count(*) AS hits, count(DISTINCT ip) AS visitors
FROM e JOIN v ON v.day BETWEEN e.last - 6 AND e.last GROUP BY last, cmsId
"""

RELATED_VIDEOS = """
WITH v AS (SELECT DISTINCT cmsId, ip FROM access_clean WHERE cmsType = 'video'),
n AS (SELECT cmsId, count(*) AS size FROM v GROUP BY cmsId),
p AS (
  SELECT a.cmsId, b.cmsId AS related_id, count(*) AS shared
  FROM v a JOIN v b ON a.ip = b.ip AND a.cmsId <> b.cmsId GROUP BY ALL HAVING count(*) >= 3
),
s AS (
  SELECT p.*, shared / (a.size + b.size - shared) AS score
  FROM p JOIN n a ON a.cmsId = p.cmsId JOIN n b ON b.cmsId = related_id
)
SELECT *, CAST(rank() OVER (PARTITION BY cmsId ORDER BY score DESC) AS INTEGER) AS score_rank FROM s QUALIFY score_rank <= 10
"""
