-- Every readable log line, repeats kept, typed through the path list.
WITH raw AS (
  SELECT file_path, line_no, modified_at, line,
         CASE WHEN ltrim(line) LIKE '{%' AND json_valid(line) THEN line END AS j
  FROM log_json
), vals AS (
  SELECT file_path, line_no, modified_at, line, j,
         json_extract_string(j, '$.artist') AS artist, json_extract_string(j, '$.auth') AS auth,
         json_extract_string(j, '$.firstName') AS firstName, json_extract_string(j, '$.gender') AS gender,
         json_extract_string(j, '$.itemInSession') AS itemInSession_t,
         json_extract_string(j, '$.lastName') AS lastName, json_extract_string(j, '$.length') AS length_t,
         json_extract_string(j, '$.level') AS level, json_extract_string(j, '$.location') AS location,
         json_extract_string(j, '$.method') AS method, json_extract_string(j, '$.page') AS page,
         json_extract_string(j, '$.registration') AS registration_t,
         json_extract_string(j, '$.sessionId') AS sessionId_t, json_extract_string(j, '$.song') AS song,
         json_extract_string(j, '$.status') AS status_t, json_extract_string(j, '$.ts') AS ts_t,
         json_extract_string(j, '$.userAgent') AS userAgent, json_extract_string(j, '$.userId') AS userId_t
  FROM raw
), typed AS (
  SELECT file_path, line_no, modified_at, line,
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN (NULLIF(itemInSession_t, '') IS NOT NULL AND TRY_CAST(itemInSession_t AS INTEGER) IS NULL)
                OR (NULLIF(length_t, '') IS NOT NULL AND TRY_CAST(length_t AS DOUBLE) IS NULL)
                OR (NULLIF(registration_t, '') IS NOT NULL AND TRY_CAST(registration_t AS DOUBLE) IS NULL)
                OR (NULLIF(sessionId_t, '') IS NOT NULL AND TRY_CAST(sessionId_t AS INTEGER) IS NULL)
                OR (NULLIF(status_t, '') IS NOT NULL AND TRY_CAST(status_t AS INTEGER) IS NULL)
                OR (NULLIF(ts_t, '') IS NOT NULL AND TRY_CAST(ts_t AS BIGINT) IS NULL)
                OR (NULLIF(userId_t, '') IS NOT NULL AND TRY_CAST(userId_t AS INTEGER) IS NULL)
              THEN 'bad_number' END AS reason,
         artist, auth, firstName, gender, TRY_CAST(NULLIF(itemInSession_t, '') AS INTEGER) AS itemInSession,
         lastName, TRY_CAST(NULLIF(length_t, '') AS DOUBLE) AS length, level, location, method, page,
         TRY_CAST(NULLIF(registration_t, '') AS DOUBLE) AS registration,
         TRY_CAST(NULLIF(sessionId_t, '') AS INTEGER) AS sessionId, song,
         TRY_CAST(NULLIF(status_t, '') AS INTEGER) AS status, TRY_CAST(NULLIF(ts_t, '') AS BIGINT) AS ts,
         userAgent, TRY_CAST(NULLIF(userId_t, '') AS INTEGER) AS userId
  FROM vals
), good AS (
  SELECT DISTINCT file_path, line_no, artist, auth, firstName, gender, itemInSession, lastName, length,
         level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId
  FROM typed WHERE reason IS NULL
)
SELECT file_path, line_no, artist, auth, firstName, gender, itemInSession, lastName, length,
       level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId
FROM typed WHERE reason IS NULL
