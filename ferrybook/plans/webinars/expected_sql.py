"""Reference implementations of the webinar queries in DuckDB SQL."""

from ferrybook.plans.expected_sql import (
    cleaned,
    valid_pages,
    qualify_latest_batch,
    qualify_latest_record,
    records,
    text,
    typed_field,
    unnest_records,
    utc,
)

_WEBINARS = records("webinar_pages", "webinars", "$._embedded.webinars")
_SESSIONS = records("webinar_pages", "sessions", "$._embedded.sessionInfoResources")
_REGISTRANTS = records("webinar_pages", "registrants", "$")
_ATTENDEES = records("webinar_pages", "attendees", "$")


def _text_columns_sql(*paths: str) -> str:
    return ", ".join(f"{text(path)} AS {path.lower()}" for path in paths)


def _timestamp_columns_sql(*paths: str) -> str:
    return ", ".join(
        f"{utc(text(path))} AS {path.rpartition('.')[2].lower()}" for path in paths
    )


WEBINARS = f"""
SELECT run_id, {_text_columns_sql("webinarKey")}, {_timestamp_columns_sql("times[0].startTime", "times[0].endTime")},
    {_text_columns_sql("webinarId", "subject")}
FROM {_WEBINARS} WHERE json_array_length(rec, '$.times') > 0"""

_SESSION_COLUMNS = f"""
    run_id, {_text_columns_sql("sessionKey", "webinarKey", "webinarID")}, {_timestamp_columns_sql("startTime", "endTime")},
    {typed_field("registrantsAttended")} AS registrantsattended"""

WEBINAR_SESSIONS = f"SELECT {_SESSION_COLUMNS} FROM {_SESSIONS}"

WEBINAR_REGISTRANTS = f"""
SELECT run_id, {_text_columns_sql("registrantKey")}, request_key AS webinarkey, {_text_columns_sql("firstName", "lastName", "email")},
    {_timestamp_columns_sql("registrationDate")}, {_text_columns_sql("status", "joinUrl", "timeZone")}
FROM {_REGISTRANTS}"""

WEBINAR_ATTENDEES = f"""
SELECT run_id, {_text_columns_sql("registrantKey", "sessionKey", "firstName", "lastName", "email")},
    {typed_field("attendanceTimeInSeconds")} AS attendancetime,
    {_timestamp_columns_sql("attendance[0].joinTime", "attendance[0].leaveTime")}
FROM {_ATTENDEES} a WHERE json_array_length(rec, '$.attendance') > 0"""


def _sanitized_columns_sql(*columns: str) -> str:
    return ", ".join(cleaned(name, "'%:") + f" AS {name}" for name in columns)


SYNC_WEBINARS = f"""
WITH webinar AS (
    SELECT * FROM ({WEBINARS}) WHERE starttime >= '2024-02-01' AND starttime < '2024-12-01'
), session AS (
    SELECT {_SESSION_COLUMNS} FROM {_SESSIONS} s
    SEMI JOIN webinar w ON w.run_id = s.run_id AND w.webinarkey = s.request_key
), taken AS (
    SELECT 'webinar' AS table_name, * FROM webinar
    UNION ALL BY NAME SELECT 'session' AS table_name, * FROM session
    UNION ALL BY NAME SELECT 'registrant' AS table_name, *
    FROM ({WEBINAR_REGISTRANTS}) SEMI JOIN webinar USING (run_id, webinarkey)
    UNION ALL BY NAME SELECT 'attendee' AS table_name, * FROM ({WEBINAR_ATTENDEES} AND EXISTS (
        FROM session s WHERE s.run_id = a.run_id AND s.webinarkey = a.request_key AND s.sessionkey = a.session_key))
), stored AS (
    SELECT table_name, run_id, {_sanitized_columns_sql("webinarkey", "webinarid", "subject", "sessionkey")}, starttime, endtime,
        registrantsattended, {_sanitized_columns_sql("registrantkey", "firstname", "lastname", "email")}, registrationdate,
        {_sanitized_columns_sql("status", "joinurl", "timezone")}, attendancetime, jointime, leavetime
    FROM taken
)
SELECT * EXCLUDE (merge_key) FROM (
    SELECT *, table_name || CASE table_name WHEN 'webinar' THEN webinarkey WHEN 'session' THEN sessionkey
        ELSE registrantkey END AS merge_key
    FROM stored)
{qualify_latest_batch("merge_key")}"""


def _records_within_page_count_sql(endpoint: str, path: str) -> str:
    within_page_count = (
        f"NOT coalesce(page_number > {typed_field('page_count', source='doc')}, false)"
    )
    return unnest_records(
        f"(SELECT * FROM {valid_pages('webinar_pages', endpoint)} WHERE {within_page_count})",
        path,
    )


def _truncated_columns_sql(*paths: str) -> str:
    return ", ".join(cleaned(text(path), "'%:", 300) + f" AS {path}" for path in paths)


_HOST_WEBINARS = f"(SELECT *, request_key AS host FROM {_records_within_page_count_sql('host_webinars', '$.webinars')} WHERE host IS NOT NULL)"


def _child_records_sql(endpoint: str, path: str) -> str:
    return f"""(
        SELECT host, run_id, webinar_id, rec FROM {_records_within_page_count_sql(endpoint, path)}
        JOIN (SELECT DISTINCT host, run_id, {typed_field("id")} AS webinar_id FROM {_HOST_WEBINARS}) USING (run_id)
        WHERE request_key = webinar_id::TEXT)"""


REFRESH_WEBINAR_TABLE = f"""
SELECT host, run_id, {_truncated_columns_sql("uuid")}, {typed_field("id")} AS id, {_truncated_columns_sql("host_id", "topic")},
    {typed_field("type", "INT")} AS type, {_timestamp_columns_sql("start_time")}, {typed_field("duration", "INT")} AS duration,
    {_truncated_columns_sql("timezone")}, {_timestamp_columns_sql("created_at")}, {_truncated_columns_sql("join_url")}
FROM {_HOST_WEBINARS} {qualify_latest_batch("host")}"""

REFRESH_REGISTRANT_TABLE = f"""
SELECT host, run_id, webinar_id, {_truncated_columns_sql("id", "email", "first_name", "last_name", "status")},
    {_timestamp_columns_sql("create_time")}, {_truncated_columns_sql("comments")}
FROM {_child_records_sql("host_registrants", "$.registrants")} {qualify_latest_batch("host")}"""

REFRESH_PARTICIPANT_TABLE = f"""
SELECT host, run_id, webinar_id, {_truncated_columns_sql("id", "name", "user_email")}, {_timestamp_columns_sql("join_time", "leave_time")},
    {typed_field("duration")} AS duration
FROM {_child_records_sql("host_participants", "$.participants")} {qualify_latest_batch("host")}"""

ATTACH_PARENT = f"""
SELECT host, run_id, webinar_id, {_text_columns_sql("id", "email")} FROM {_child_records_sql("host_registrants", "$.registrants")}"""

QUARANTINE_MALFORMED = f"""
SELECT DISTINCT page_id, 0 AS record_no, endpoint,
    CASE WHEN http_status <> 200 THEN 'http_error' WHEN NOT coalesce(json_valid(body), false) THEN 'unreadable_body'
        WHEN endpoint IN ('registrants', 'attendees') AND json_type(TRY_CAST(body AS JSON)) <> 'ARRAY'
        THEN 'not_a_list' END AS reason
FROM webinar_pages WHERE endpoint IN ('webinars', 'sessions', 'registrants', 'attendees') AND reason IS NOT NULL
UNION ALL SELECT page_id, CAST(record_no AS INT), endpoint, 'no_times'
FROM {_WEBINARS} WHERE coalesce(json_array_length(rec, '$.times'), 0) = 0
UNION ALL SELECT page_id, CAST(record_no AS INT), endpoint, 'no_attendance'
FROM {_ATTENDEES} WHERE coalesce(json_array_length(rec, '$.attendance'), 0) = 0"""

KEEP_FIELDS = f"""
SELECT webinar_id, CAST(generate_subscripts(kept, 1) AS INT) AS field_no, unnest(kept) AS field,
    json_extract_string(rec, unnest(kept)) AS value
FROM (
    SELECT {typed_field("id")} AS webinar_id, rec, list_filter(json_keys(rec), lambda name: name IN
        ('uuid', 'id', 'host_id', 'topic', 'type', 'start_time', 'duration', 'timezone', 'created_at', 'join_url')
    ) AS kept
    FROM {records("webinar_pages", "host_webinars", "$.webinars")}
    WHERE webinar_id IS NOT NULL {qualify_latest_record("webinar_id")})"""

UNION_BATCHES = f"""
SELECT endpoint, run_id, request_key AS webinar_key, {text("registrantKey")} AS registrant_key, {_text_columns_sql("email")},
    {text("firstName")} AS first_name, {text("lastName")} AS last_name, {_text_columns_sql("status")},
    {utc(text("registrationDate"))} AS registered_at, {text("timeZone")} AS time_zone
FROM {_REGISTRANTS}
UNION ALL BY NAME
SELECT endpoint, run_id, request_key AS webinar_key, {text("id")} AS registrant_key,
    {_text_columns_sql("email", "first_name", "last_name", "status", "comments")}, {utc(text("create_time"))} AS registered_at
FROM {records("webinar_pages", "host_registrants", "$.registrants")}"""

_LATEST_WEBINARS = f"""(
    SELECT run_id, {_text_columns_sql("webinarKey", "subject")} FROM {_WEBINARS}
    WHERE webinarkey IS NOT NULL {qualify_latest_record("webinarkey")})"""

HIERARCHY_JOIN = f"""
SELECT w.webinarkey, a.session_key AS sessionkey, {text("registrantKey", "a.rec")} AS registrantkey, subject,
    {utc(text("startTime", "s.rec"))} AS session_start, {text("email", "a.rec")} AS email,
    {typed_field("attendanceTimeInSeconds", source="a.rec")} AS attendancetime
FROM {_LATEST_WEBINARS} w
JOIN {_SESSIONS} s ON s.run_id = w.run_id AND s.request_key = w.webinarkey
JOIN {_ATTENDEES} a
    ON a.run_id = w.run_id AND a.request_key = w.webinarkey AND a.session_key = {text("sessionKey", "s.rec")}
WHERE registrantkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY w.webinarkey, sessionkey, registrantkey
    ORDER BY s.page_id DESC, s.record_no DESC, a.page_id DESC, a.record_no DESC) = 1"""

WEBINAR_FUNNEL = f"""
WITH signed_up AS (
    SELECT DISTINCT webinarkey, {_text_columns_sql("registrantKey")}, true AS signed_up
    FROM {_LATEST_WEBINARS} JOIN {_REGISTRANTS} USING (run_id)
    WHERE request_key = webinarkey AND registrantkey IS NOT NULL
), came AS (
    SELECT DISTINCT webinarkey, registrantkey, true AS came FROM ({HIERARCHY_JOIN})
)
SELECT webinarkey, count(signed_up) AS registered, count(*) FILTER (signed_up AND came) AS attended,
    registered - attended AS no_shows, count(came) - attended AS walk_ins,
    attended / nullif(registered, 0) AS attendance_rate
FROM {_LATEST_WEBINARS}
LEFT JOIN (FROM signed_up FULL JOIN came USING (webinarkey, registrantkey)) USING (webinarkey)
GROUP BY webinarkey"""

_INTERVALS = f"""(
    SELECT DISTINCT sessionkey, registrantkey, {utc(text("joinTime", "entry"))} AS joined,
        {utc(text("leaveTime", "entry"))} AS gone
    FROM (
        SELECT {_text_columns_sql("sessionKey", "registrantKey")}, unnest(json_extract(rec, '$.attendance[*]')) AS entry
        FROM {_ATTENDEES})
    WHERE sessionkey IS NOT NULL AND registrantkey IS NOT NULL AND gone > joined)"""

ATTENDANCE_TIME = f"""
SELECT sessionkey, registrantkey, count(*) FILTER (reached IS NULL OR joined > reached) AS stays,
    CAST(sum(greatest(epoch_us(gone) - epoch_us(greatest(joined, reached)), 0)) // 1000000 AS BIGINT)
        AS seconds_present,
    min(joined) AS first_join, max(gone) AS last_leave
FROM (
    SELECT *, max(gone) OVER (PARTITION BY sessionkey, registrantkey ORDER BY joined, gone
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM {_INTERVALS})
GROUP BY ALL"""

PEAK_ATTENDANCE = f"""
WITH intervals AS {_INTERVALS}, audiences AS (
    SELECT sessionkey, instant, count(DISTINCT registrantkey) AS present
    FROM (SELECT DISTINCT sessionkey, joined AS instant FROM intervals) JOIN intervals USING (sessionkey)
    WHERE joined <= instant AND instant < gone GROUP BY ALL
)
SELECT sessionkey, people, present AS peak, instant AS peak_at
FROM audiences
JOIN (SELECT sessionkey, count(DISTINCT registrantkey) AS people FROM intervals GROUP BY ALL) USING (sessionkey)
QUALIFY row_number() OVER (PARTITION BY sessionkey ORDER BY present DESC, instant) = 1"""
