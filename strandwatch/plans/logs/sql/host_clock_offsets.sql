-- with: entries
SELECT host, msg_time::DATE AS arrival_date, count(*) AS n_entries,
       median(date_diff('second', date_trunc('second', msg_time), ts))::DOUBLE AS seconds_ahead,
       abs(seconds_ahead) > 60 AS is_off
FROM entries
GROUP BY host, arrival_date
