SELECT level::INT AS severity, severity::VARCHAR AS digit,
       ['emerg', 'alert', 'crit', 'err', 'warn', 'notice', 'info', 'debug'][severity + 1] AS label,
       if(severity = 3, ' err', label) AS compat_label
FROM range(8) AS levels(level)
