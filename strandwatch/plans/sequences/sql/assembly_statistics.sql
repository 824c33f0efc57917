-- with: fasta_record_index
SELECT file_id, count(*) AS n_records, sum(size)::BIGINT AS n_bases, max(size) AS longest,
       min(size) FILTER (2 * (so_far - size) < total) AS n50,
       nullif(count(*) FILTER (2 * (so_far - size) < total), 0) AS l50
FROM (
    SELECT file_id, n_bases AS size, sum(n_bases) OVER (PARTITION BY file_id) AS total,
           sum(n_bases) OVER (PARTITION BY file_id ORDER BY n_bases DESC, header_line_no) AS so_far
    FROM fasta_record_index
)
GROUP BY file_id
