SELECT file_name, count(*) AS line_count, count(reason) AS bad_lines,
    min(seq) FILTER (reason IS NOT NULL) AS first_bad_seq, count(reason) = 0 AS accepted
FROM csv_lines
GROUP BY file_name
