-- with: replay_alerts
-- The fields, or the error, of every distinct log line in the tables.
WITH split AS (
    SELECT line, string_split(line, ',') AS f,
           CASE WHEN regexp_full_match(f[3], '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)  ?\d\d? \d\d:\d\d:\d\d')
                THEN try_strptime('2024 ' || replace(f[3], '  ', ' '), '%Y %b %d %H:%M:%S') END AS ts
    FROM (
        SELECT msg_value AS line FROM syslog_records
        UNION SELECT line FROM log_file_lines
        UNION SELECT line FROM replay_alerts
    )
)
SELECT line, try_cast(f[1] AS INT) AS severity, try_cast(f[2] AS INT) AS facility, ts, f[4] AS host, f[5] AS tag,
       array_to_string(f[6:], ',') AS message, regexp_extract(f[5], '^[^\[:]*') AS program, ts::DATE AS log_date,
       CASE WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN len(f) < 6 THEN 'fields'
            WHEN NOT regexp_full_match(f[1], '[0-7]') THEN 'severity'
            WHEN NOT regexp_full_match(f[2], '\d\d?') OR facility > 23 THEN 'facility'
            WHEN ts IS NULL THEN 'time'
            WHEN f[4] = '' THEN 'host' END AS error
FROM split
