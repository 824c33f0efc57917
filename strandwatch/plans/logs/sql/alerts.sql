-- with: entries
SELECT * FROM entries WHERE severity <= 3
