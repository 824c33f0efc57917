-- DuckDB's regular expressions differ from Java's, so this holds for the syntax that they share.
SELECT *, CASE
    WHEN coalesce(consumer_group, '') = '' OR coalesce(in_pattern, '') = '' OR coalesce(out_topic, '') = ''
      OR interval_ms IS NULL OR threshold IS NULL THEN 'missing'
    WHEN try(regexp_full_match(out_topic, in_pattern)) IS NULL THEN 'pattern'
    WHEN interval_ms <= 0 THEN 'interval'
    WHEN threshold NOT BETWEEN 0 AND 7 THEN 'threshold'
    WHEN regexp_full_match(out_topic, '(?i)' || in_pattern) THEN 'loop'
END AS problem
FROM alert_configs
