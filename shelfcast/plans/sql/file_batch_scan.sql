SELECT b.file_id, b.file_name, b.size_bytes, CAST(coalesce(n.n_lines, 0) AS INTEGER) AS n_lines,
       h.header
FROM batch_files b
LEFT JOIN (SELECT file_id, count(*) AS n_lines FROM batch_lines GROUP BY file_id) n USING (file_id)
LEFT JOIN (SELECT file_id, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS header
           FROM batch_lines WHERE line_no = 1) h USING (file_id)
