"""Plain SQL statements of what several jobs return, for cross-checking.

Each constant is a standalone DuckDB query over the stored tables,
registered as views under their own names.  They restate the rules of the
jobs field by field (no shared code with the Spark implementation), so a
test that runs both and compares rows catches a parsing or counting slip on
either side.  Bytes that are not valid UTF-8 make DuckDB's decode fail; the
statements read such payloads as unparseable, which is what the Spark jobs
conclude for the stored records as well.
"""

# Access-log records of the subscribed topics, parsed field by field.
_PARSED = r"""
WITH rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, try(decode(value)) AS line
  FROM access_records WHERE topic IN ('weblog', 'weblog_backfill')
), f AS (
  SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fields FROM rec
), g AS (
  SELECT *, fields[1] AS ip, fields[2] AS time_text,
         string_split(rtrim(fields[3], ' '), ' ')[2] AS url,
         fields[4] AS status_text, fields[5] AS referer
  FROM f
), h AS (
  SELECT *,
    CASE WHEN NOT starts_with(url, '/class') THEN 0
         ELSE try_cast(regexp_extract(string_split(url, '/')[3], '^([+-]?[0-9]+)\.[^.]*$', 1) AS INTEGER)
    END AS course_id,
    CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS log_ts,
    CASE WHEN regexp_full_match(status_text, '[+-]?[0-9]+') THEN try_cast(status_text AS INTEGER) END
      AS status_code
  FROM g
), parsed AS (
  SELECT *,
    replace(replace(replace(time_text, '-', ''), ':', ''), ' ', '') AS log_time,
    substr(replace(time_text, '-', ''), 1, 8) AS day,
    regexp_extract(replace(referer, '//', '/'), '^[^/]*/([^/]*)/+[^/]', 1) AS host,
    CASE WHEN line IS NULL OR len(fields) < 5 THEN 'fields'
         WHEN url IS NULL THEN 'request'
         WHEN course_id IS NULL THEN 'course_id'
         WHEN log_ts IS NULL THEN 'time'
         WHEN status_code IS NULL THEN 'status' END AS reason
  FROM h
), clean AS (
  SELECT * FROM parsed WHERE reason IS NULL
), clicks AS (
  SELECT * FROM clean WHERE course_id <> 0
), referrals AS (
  SELECT * FROM clicks WHERE host <> ''
)
"""

RECEIVED_OFFSET_RANGES = """
WITH once AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS deliveries FROM access_records GROUP BY ALL
), runs AS (
  SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS run FROM once
), ranges AS (
  SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
         CAST(sum(deliveries) - count(*) AS BIGINT) AS redeliveries
  FROM runs GROUP BY topic, kafka_partition, run
)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY first_offset) - 1 AS missing_before
FROM ranges
"""

PARSE_ACCESS_LOG = _PARSED + """
SELECT topic, kafka_partition, kafka_offset, ip, log_time, course_id, status_code, referer FROM clean
"""

COURSE_CLICKS = _PARSED + """
SELECT topic, kafka_partition, kafka_offset, ip, log_time, course_id, status_code, referer FROM clicks
"""

SEARCH_REFERRAL_CLICKS = _PARSED + """
SELECT topic, kafka_partition, kafka_offset, host, course_id, log_time FROM referrals
"""

ACCESS_TIME_MILLIS = _PARSED + """
SELECT topic, kafka_partition, kafka_offset, epoch_ms(log_ts) AS log_millis FROM clean
"""

DAILY_COURSE_CLICKS = _PARSED + """
SELECT day, course_id, day || '_' || CAST(course_id AS VARCHAR) AS day_course, count(*) AS click_count
FROM clicks GROUP BY day, course_id
"""

DAILY_SEARCH_COURSE_CLICKS = _PARSED + """
SELECT day, host, course_id, day || '_' || host || '_' || CAST(course_id AS VARCHAR) AS day_search_course,
       count(*) AS click_count
FROM referrals GROUP BY day, host, course_id
"""

COURSE_CLICK_DELTAS_PER_BATCH = _PARSED + """
SELECT CAST(floor((epoch_us(broker_ts) - epoch_us(TIMESTAMP '2026-03-02 00:00:00')) / 5000000) AS BIGINT)
         AS batch_no, day, course_id, count(*) AS click_count
FROM clicks GROUP BY ALL
"""

COURSE_TOTALS_AS_OF_BATCH = _PARSED + """
, d AS (
  SELECT CAST(floor((epoch_us(broker_ts) - epoch_us(TIMESTAMP '2026-03-02 00:00:00')) / 5000000) AS BIGINT)
           AS batch_no, day, course_id, count(*) AS click_count
  FROM clicks GROUP BY ALL
)
SELECT batch_no, day, course_id,
       sum(click_count) OVER (PARTITION BY day, course_id ORDER BY batch_no) AS total_so_far
FROM d
"""

SEARCH_COURSE_TOTALS_AS_OF_BATCH = _PARSED + """
, d AS (
  SELECT CAST(floor((epoch_us(broker_ts) - epoch_us(TIMESTAMP '2026-03-02 00:00:00')) / 5000000) AS BIGINT)
           AS batch_no, day, host, course_id, count(*) AS click_count
  FROM referrals GROUP BY ALL
)
SELECT batch_no, day, host, course_id,
       sum(click_count) OVER (PARTITION BY day, host, course_id ORDER BY batch_no) AS total_so_far
FROM d
"""

LATE_CLICK_ACCUMULATION = _PARSED + """
SELECT day, course_id, count(*) AS click_count,
       count(*) FILTER (WHERE strftime(make_timestamp(epoch_us(broker_ts)), '%Y%m%d') > day) AS late_count,
       max(CAST(floor((epoch_us(broker_ts) - epoch_us(log_ts)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM clicks GROUP BY day, course_id
"""

DAILY_UNIQUE_VISITORS_PER_COURSE = _PARSED + """
SELECT day, course_id, count(DISTINCT ip) AS visitors, count(*) AS clicks FROM clicks GROUP BY day, course_id
"""

TOP_COURSES_PER_DAY = _PARSED + """
, d AS (SELECT day, course_id, count(*) AS click_count FROM clicks GROUP BY day, course_id),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY click_count DESC, course_id) AS rank FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, course_id, click_count FROM r WHERE rank <= 10
"""

TOP_IPS_PER_DAY = _PARSED + """
, d AS (SELECT day, ip, count(*) AS requests FROM clean GROUP BY day, ip),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, ip) AS rank FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, ip, requests FROM r WHERE rank <= 10
"""

STATUS_CODE_COUNTS_PER_DAY = _PARSED + """
SELECT day, status_code, count(*) AS requests, count(*) FILTER (WHERE course_id <> 0) AS course_requests
FROM clean GROUP BY day, status_code
"""

REFERRAL_HOST_SHARE_PER_DAY = _PARSED + """
, t AS (SELECT day, count(*) AS n FROM clicks GROUP BY day),
r AS (SELECT day, host, count(*) AS referral_clicks FROM referrals GROUP BY day, host)
SELECT r.day, r.host, r.referral_clicks, r.referral_clicks / t.n AS share FROM r JOIN t USING (day)
"""

COURSE_CLICK_TREND = _PARSED + """
, d AS (SELECT day, course_id, count(*) AS click_count FROM clicks GROUP BY day, course_id)
SELECT a.day, a.course_id, a.click_count, coalesce(b.click_count, 0) AS previous_day_clicks,
       a.click_count - coalesce(b.click_count, 0) AS change
FROM d a LEFT JOIN d b
  ON a.course_id = b.course_id
 AND strptime(a.day, '%Y%m%d') = strptime(b.day, '%Y%m%d') + INTERVAL 1 DAY
"""

TOP_REFERRAL_HOSTS_PER_DAY = _PARSED + """
, d AS (SELECT day, host, count(*) AS referral_clicks FROM referrals GROUP BY day, host),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY referral_clicks DESC, host) AS rank FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, host, referral_clicks FROM r WHERE rank <= 10
"""

VISITOR_SESSIONS_PER_DAY = _PARSED + """
, s AS (
  SELECT ip, log_ts,
         CASE WHEN lag(log_ts) OVER w IS NULL OR epoch(log_ts) - epoch(lag(log_ts) OVER w) > 1800
              THEN 1 ELSE 0 END AS start
  FROM clean WINDOW w AS (PARTITION BY ip ORDER BY log_ts)
), n AS (
  SELECT ip, log_ts, sum(start) OVER (PARTITION BY ip ORDER BY log_ts, start DESC
                                      ROWS UNBOUNDED PRECEDING) AS session
  FROM s
), sess AS (
  SELECT ip, session, min(log_ts) AS st, count(*) AS requests FROM n GROUP BY ip, session
)
SELECT strftime(st, '%Y%m%d') AS day, count(*) AS sessions, count(DISTINCT ip) AS visitors,
       CAST(sum(requests) AS BIGINT) AS session_requests
FROM sess GROUP BY 1
"""

# Requests in order with the pause before each, and the visits they form.
_VISITS = _PARSED + """
, ordered AS (
  SELECT *, epoch(log_ts) - epoch(lag(log_ts) OVER w) AS pause, row_number() OVER w AS nth
  FROM clean WINDOW w AS (PARTITION BY ip ORDER BY log_ts, topic, kafka_partition, kafka_offset)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 1800) OVER (PARTITION BY ip ORDER BY nth) AS visit
  FROM ordered
), visits AS (
  SELECT ip, min(log_ts) AS visit_start, max(log_ts) AS visit_end, count(*) AS requests,
         count(*) FILTER (WHERE course_id <> 0) AS course_clicks, arg_min(host, nth) AS host,
         arg_min(url, nth) AS entry_url, arg_max(url, nth) AS exit_url
  FROM numbered GROUP BY ip, visit
)
"""

VISIT_SOURCES_PER_DAY = _VISITS + """
SELECT strftime(visit_start, '%Y%m%d') AS day, host, count(*) AS visits, CAST(sum(course_clicks) AS BIGINT) AS course_clicks
FROM visits GROUP BY ALL
"""

LIVE_VISITS = _VISITS + """
SELECT ip, visit_start, visit_end, requests, course_clicks, entry_url, exit_url FROM visits
"""

NEXT_COURSES_CLICKED = _PARSED + """
, steps AS (
  SELECT course_id AS next_course_id, lag(course_id) OVER w AS course_id, epoch(log_ts) - epoch(lag(log_ts) OVER w) AS pause
  FROM clicks WINDOW w AS (PARTITION BY ip ORDER BY log_ts, topic, kafka_partition, kafka_offset)
), moves AS (
  SELECT course_id, next_course_id, count(*) AS moves
  FROM steps WHERE course_id <> next_course_id AND pause <= 1800 GROUP BY ALL
)
SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY moves DESC, next_course_id) AS INTEGER) AS rank,
       next_course_id, moves, moves / sum(moves) OVER (PARTITION BY course_id) AS share
FROM moves QUALIFY rank <= 10
"""

VISITOR_RETENTION = _PARSED + """
, days AS (
  SELECT DISTINCT ip, CAST(log_ts AS DATE) AS day FROM clean
), cohort AS (
  SELECT ip, day, min(day) OVER (PARTITION BY ip) AS first_day FROM days
), counted AS (
  SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors FROM cohort GROUP BY ALL
)
SELECT strftime(first_day, '%Y%m%d'), days_later, visitors,
       visitors / first_value(visitors) OVER (PARTITION BY first_day ORDER BY days_later)
FROM counted
"""

PEAK_REQUEST_RATE_PER_IP = _PARSED + """
, spans AS (
  SELECT ip, log_ts, count(*) OVER (PARTITION BY ip ORDER BY log_ts
                                    RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS held
  FROM clean
)
SELECT ip, count(*) AS requests, max(held) AS peak_requests,
       min(log_ts) FILTER (WHERE held = most) AS peak_start
FROM (SELECT *, max(held) OVER (PARTITION BY ip) AS most FROM spans) GROUP BY ip
"""

CRAWLER_SHARE_PER_DAY = _PARSED + """
, per_ip AS (
  SELECT day, ip, count(*) AS requests, count(*) FILTER (WHERE course_id <> 0) AS clicks
  FROM clean GROUP BY day, ip
), flagged AS (
  SELECT *, requests >= sum(requests) OVER (PARTITION BY day) * 0.01 AS crawler FROM per_ip
)
SELECT day, CAST(sum(requests) AS BIGINT) AS requests,
       count(*) FILTER (WHERE crawler) AS crawler_ips,
       CAST(coalesce(sum(requests) FILTER (WHERE crawler), 0) AS BIGINT) AS crawler_requests,
       coalesce(sum(requests) FILTER (WHERE crawler), 0) / sum(requests) AS crawler_share,
       CAST(sum(clicks) AS BIGINT) AS course_clicks,
       CAST(coalesce(sum(clicks) FILTER (WHERE NOT crawler), 0) AS BIGINT)
         AS course_clicks_without_crawlers
FROM flagged GROUP BY day
"""

PAGE_REQUESTS_PER_DAY = _PARSED + """
SELECT day, url, count(*) AS requests FROM clean GROUP BY day, url
"""

MALFORMED_RATE_PER_HOUR = _PARSED + """
SELECT make_timestamp(epoch_us(broker_ts) - epoch_us(broker_ts) % 3600000000) AS hour,
       count(*) AS records, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL) AS clean
FROM parsed GROUP BY 1
"""

HOURLY_COURSE_CLICKS = _PARSED + """
SELECT make_timestamp(epoch_us(log_ts) - epoch_us(log_ts) % 3600000000) AS hour_start, course_id,
       count(*) AS click_count
FROM clicks GROUP BY 1, 2
"""

CLEAN_CLICK_TABLE_WRITE = _PARSED + """
SELECT day, topic, kafka_partition, kafka_offset, ip, log_time, course_id, status_code, referer FROM clicks
"""

CLICKSTREAM_STATS_APP = _PARSED + """
SELECT 'course' AS counter, day || '_' || CAST(course_id AS VARCHAR) AS row_key, count(*) AS click_count
FROM clicks GROUP BY 2
UNION ALL
SELECT 'search_course', day || '_' || host || '_' || CAST(course_id AS VARCHAR), count(*)
FROM referrals GROUP BY 2
"""

# Text lines split into tokens on single spaces.
_TOKENS = """
WITH l AS (
  SELECT *, CASE WHEN value = '' THEN ['']
                 WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines WHERE value IS NOT NULL
), tok AS (
  SELECT line_id, channel, source_name, arrival_ts, batch_no,
         CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word
  FROM l
)
"""

TOKENIZE_LINES = _TOKENS + "SELECT line_id, pos, word FROM tok"

WORD_COUNT_PER_BATCH = _TOKENS + """
SELECT batch_no, word, count(*) AS word_count FROM tok GROUP BY batch_no, word
"""

NETWORK_WORD_COUNT = _TOKENS + """
SELECT batch_no, word, count(*) AS word_count FROM tok WHERE channel = 'socket' GROUP BY batch_no, word
"""

FILE_WORD_COUNT = _TOKENS + """
SELECT batch_no, word, count(*) AS word_count FROM tok WHERE channel = 'file' GROUP BY batch_no, word
"""

TOPIC_WORD_COUNT = _TOKENS + """
SELECT batch_no, word, count(*) AS word_count FROM tok
WHERE channel = 'kafka' AND source_name IN ('wordtopic', 'wordtopic_eu') GROUP BY batch_no, word
"""

SQL_WORD_COUNT = _TOKENS + """
SELECT batch_no, word, count(*) AS total FROM tok WHERE channel = 'socket' GROUP BY batch_no, word
"""

WORD_COUNT_TO_DATABASE = _TOKENS + """
SELECT batch_no, word, count(*) AS wordcount FROM tok WHERE channel = 'socket' GROUP BY batch_no, word
"""

WORD_TOTALS = _TOKENS + "SELECT word, count(*) AS total FROM tok GROUP BY word"

STATEFUL_WORD_COUNT = _TOKENS + """
SELECT word, count(*) AS total FROM tok WHERE channel = 'socket' GROUP BY word
"""

RUNNING_WORD_TOTALS_BY_BATCH = _TOKENS + """
, d AS (SELECT batch_no, word, count(*) AS n FROM tok WHERE channel = 'socket' GROUP BY batch_no, word)
SELECT batch_no, word, sum(n) OVER (PARTITION BY word ORDER BY batch_no) AS total FROM d
"""

WORD_COUNT_PER_FILE = _TOKENS + """
SELECT source_name, word, count(*) AS word_count FROM tok WHERE channel = 'file' GROUP BY source_name, word
"""

WINDOWED_WORD_COUNTS = _TOKENS + """
SELECT make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 60000000) AS window_start, word,
       count(*) AS word_count
FROM tok GROUP BY 1, 2
"""

TRENDING_WORDS = _TOKENS + """
, hourly AS (
  SELECT make_timestamp(epoch_us(arrival_ts) - epoch_us(arrival_ts) % 3600000000) AS hour_start, word,
         count(*) AS word_count
  FROM tok GROUP BY 1, 2
), history AS (
  SELECT *, CAST(coalesce(sum(word_count) OVER (
           PARTITION BY word ORDER BY hour_start
           RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS BIGINT) AS previous_count
  FROM hourly
)
SELECT hour_start, CAST(row_number() OVER (
         PARTITION BY hour_start ORDER BY 24 * word_count - previous_count DESC, word) AS INTEGER) AS rank,
       word, word_count, previous_count
FROM history WHERE 24 * word_count > previous_count QUALIFY rank <= 10
"""

FILE_KEYWORDS = _TOKENS + """
, counted AS (
  SELECT source_name, word, count(*) AS occurrences FROM tok WHERE channel = 'file' GROUP BY source_name, word
), scored AS (
  SELECT source_name, word, occurrences,
         occurrences * ln((SELECT count(DISTINCT source_name) FROM counted) / count(*) OVER (PARTITION BY word)) AS score
  FROM counted
)
SELECT source_name, CAST(row_number() OVER (PARTITION BY source_name ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, occurrences, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

LOST_SHIPPED_LINES = """
WITH shipped AS (
  SELECT body AS line, count(DISTINCT event_id) AS shipped, min(received_ts) AS first_shipped
  FROM agent_events WHERE headers.file IS NOT NULL GROUP BY body
), received AS (
  SELECT line, count(*) AS received
  FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, value AS line FROM access_records) GROUP BY line
)
SELECT line, shipped, coalesce(received, 0) AS received, shipped - coalesce(received, 0) AS missing, first_shipped
FROM shipped LEFT JOIN received USING (line) WHERE shipped > coalesce(received, 0)
"""

COUNTS_AS_SERVED = """
WITH asked AS (
  SELECT *, row_number() OVER () AS nth,
         CASE counter WHEN 'course' THEN 'course_clickcount'
                      WHEN 'search_course' THEN 'course_search_clickcount' END AS table_name
  FROM counter_keys
), puts AS (
  SELECT table_name, row_key, version,
         {'version': version, 'put_id': put_id, 'number':
          CASE WHEN regexp_full_match(value, '[0-9]+') THEN try_cast(value AS BIGINT) END} AS put
  FROM cell_puts WHERE family = 'info' AND qualifier = 'click_count'
), found AS (
  SELECT nth, max(put) FILTER (WHERE version <= epoch_ms(requested_ts)) AS served, max(put) AS latest
  FROM asked JOIN puts USING (table_name, row_key) GROUP BY nth
), shown AS (
  SELECT lookup_id, counter, row_key, requested_ts, served.version AS served_version,
         CASE WHEN served IS NULL THEN 0 ELSE served.number END AS served_count,
         CASE WHEN latest IS NULL THEN 0 ELSE latest.number END AS latest_count
  FROM asked LEFT JOIN found USING (nth)
)
SELECT *, served_count IS DISTINCT FROM latest_count AS outdated FROM shown
"""

LANDED_FILE_LINES = """
SELECT line_id, source_name, batch_no, value FROM text_lines WHERE channel = 'file'
"""

# Name records keyed by their second comma-separated field.
_KEYED = r"""
WITH k AS (
  SELECT line_id, batch_no, value,
         string_split(regexp_replace(value, ',+$', ''), ',')[2] AS name
  FROM name_lines
), b AS (SELECT DISTINCT name FROM blocked_names)
"""

BLACKLIST_KEY_LINES = _KEYED + "SELECT line_id, name, value FROM k"

BLACKLIST_LEFT_JOIN = _KEYED + """
SELECT k.line_id, k.name, k.value, CASE WHEN b.name IS NOT NULL THEN true END AS blocked
FROM k LEFT JOIN b ON k.name = b.name WHERE k.name IS NOT NULL
"""

BLACKLIST_TRANSFORM_APP = _KEYED + """
SELECT line_id, batch_no, value FROM k
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM b)
"""

BLOCKED_NAME_HITS = _KEYED + """
SELECT k.batch_no, k.name, count(*) AS dropped FROM k JOIN b ON k.name = b.name GROUP BY 1, 2
"""

# Increments of each batch's latest write, exact repeats once.
_COUNTED = """
WITH latest_write AS (
  SELECT stream_id, batch_id, max(written_ts) AS written_ts FROM counter_deltas GROUP BY 1, 2
), counted AS (
  SELECT DISTINCT d.stream_id, d.batch_id, d.counter, d.row_key, d.delta, d.written_ts
  FROM counter_deltas d JOIN latest_write USING (stream_id, batch_id, written_ts)
), totals AS (
  SELECT counter, row_key, sum(delta) AS click_count FROM counted GROUP BY 1, 2
)
"""

COUNTER_TOTALS = _COUNTED + "SELECT counter, row_key, CAST(click_count AS BIGINT) AS click_count FROM totals"

COUNTER_SNAPSHOT_COMPACTION = COUNTER_TOTALS

COUNTER_REPAIR_FROM_LOG = _PARSED + "," + _COUNTED.strip()[len("WITH"):] + """
, recount AS (
  SELECT 'course' AS counter, day || '_' || CAST(course_id AS VARCHAR) AS row_key, count(*) AS n FROM clicks GROUP BY ALL
  UNION ALL
  SELECT 'search_course', day || '_' || host || '_' || CAST(course_id AS VARCHAR), count(*) FROM referrals GROUP BY ALL
), sides AS (
  SELECT counter, row_key, CAST(coalesce(t.click_count, 0) AS BIGINT) AS stored_count, coalesce(r.n, 0) AS log_count
  FROM totals t FULL JOIN recount r USING (counter, row_key)
)
SELECT *, log_count - stored_count AS correction FROM sides
WHERE stored_count <> log_count AND substr(row_key, 1, 8) IN (SELECT day FROM clicks)
"""

COUNTER_LOOKUP = _COUNTED + """
SELECT k.lookup_id, k.counter, k.row_key, CAST(coalesce(t.click_count, 0) AS BIGINT) AS click_count
FROM counter_keys k LEFT JOIN totals t ON k.counter = t.counter AND k.row_key = t.row_key
"""

COUNTER_BATCHES_COMMITTED = _COUNTED + """
, per_batch AS (
  SELECT stream_id, batch_id, count(DISTINCT written_ts) AS writes FROM counter_deltas GROUP BY 1, 2
), rows_per_batch AS (
  SELECT stream_id, batch_id, count(*) AS n FROM counted GROUP BY 1, 2
)
SELECT p.stream_id, count(*) AS batches, max(p.batch_id) AS last_batch_id,
       count(*) FILTER (WHERE p.writes > 1) AS rewritten_batches,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS counted_rows
FROM per_batch p LEFT JOIN rows_per_batch r USING (stream_id, batch_id)
GROUP BY p.stream_id
"""

# Latest put of every cell: greatest version, then greatest put id.
_CELLS = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY version DESC, put_id DESC) AS rn
  FROM cell_puts
), latest AS (SELECT * FROM ranked WHERE rn = 1),
counts AS (
  SELECT table_name, row_key,
         CASE WHEN regexp_full_match(value, '[0-9]+') THEN try_cast(value AS BIGINT) END AS click_count
  FROM latest WHERE family = 'info' AND qualifier = 'click_count'
)
"""

CELL_LATEST_VALUES = _CELLS + """
SELECT table_name, row_key, family, qualifier, value, version FROM latest
"""

CELL_COUNTER_VALUES = _CELLS + """
SELECT table_name, row_key, click_count, click_count IS NOT NULL AS valid FROM counts
"""

COUNTER_MERGE_INTO_CELLS = _CELLS + "," + _COUNTED.strip()[len("WITH"):] + """
, stored AS (
  SELECT CASE table_name WHEN 'course_clickcount' THEN 'course'
                         WHEN 'course_search_clickcount' THEN 'search_course' END AS counter,
         row_key, click_count AS base
  FROM counts
  WHERE table_name IN ('course_clickcount', 'course_search_clickcount')
)
SELECT coalesce(s.counter, t.counter) AS counter, coalesce(s.row_key, t.row_key) AS row_key,
       CAST(coalesce(s.base, 0) AS BIGINT) AS base, CAST(coalesce(t.click_count, 0) AS BIGINT) AS added,
       CAST(coalesce(s.base, 0) + coalesce(t.click_count, 0) AS BIGINT) AS click_count
FROM stored s FULL OUTER JOIN totals t ON s.counter = t.counter AND s.row_key = t.row_key
"""

# Agent envelopes.
AGENT_ENVELOPE_READ = """
SELECT event_id, agent, headers.host AS host, headers.file AS file, headers.timestamp_ms AS header_ts_ms,
       headers.topic AS header_topic, body, received_ts
FROM agent_events
"""

SHIP_ACCESS_LOG_TO_TOPIC = """
SELECT event_id, 'weblog' AS topic, body AS value FROM agent_events WHERE headers.file IS NOT NULL
"""

SHIP_APP_LOG_TO_TOPIC = """
SELECT event_id, 'applog' AS topic, body AS value FROM agent_events WHERE headers.topic = 'applog'
"""

APP_LOG_LEVEL_COUNTS = r"""
WITH e AS (
  SELECT DISTINCT event_id, strftime(make_timestamp(epoch_us(received_ts)), '%Y%m%d') AS day,
         regexp_replace(try(decode(body)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
  FROM agent_events WHERE headers.topic = 'applog'
), p AS (
  SELECT day,
         CASE WHEN regexp_full_match(text, '[A-Z]+ +ticker - value:[0-9]+')
              THEN regexp_extract(text, '^([A-Z]+)', 1) END AS level,
         CASE WHEN regexp_full_match(text, '[A-Z]+ +ticker - value:[0-9]+')
              THEN try_cast(regexp_extract(text, '([0-9]+)$', 1) AS BIGINT) END AS value
  FROM e
)
SELECT day, level, count(*) AS events, max(value) AS max_value FROM p GROUP BY day, level
"""
