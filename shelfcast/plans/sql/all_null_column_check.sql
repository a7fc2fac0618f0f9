WITH lines AS (
  SELECT file_id, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM batch_lines
), parsed AS (
  SELECT file_id, line_no, t,
         string_split(array_to_string(list_transform(string_split(t, '"'),
             lambda p, i: CASE WHEN i % 2 = 1 THEN replace(p, ',', chr(1)) ELSE p END), ''), chr(1)) AS fields,
         (length(t) - length(replace(t, '"', ''))) % 2 = 1 AS open_quote
  FROM lines
), contract AS (
  SELECT max(column_count) AS column_count,
         list_sort(list(column_name)) AS sorted_names,
         max(name_prefix || '_[0-9]{' || CAST(date_stamp_len AS VARCHAR) || '}_[0-9]{'
             || CAST(time_stamp_len AS VARCHAR) || '}[.]csv') AS pattern
  FROM file_contract
), headers AS (
  SELECT file_id, fields AS header_fields, len(fields) AS n_columns FROM parsed WHERE line_no = 1
), data AS (
  SELECT file_id, line_no, fields, open_quote FROM parsed WHERE line_no > 1 AND t <> ''
), bad AS (
  SELECT h.file_id, count(d.file_id) FILTER (WHERE len(d.fields) > h.n_columns OR d.open_quote) AS bad_lines
  FROM headers h LEFT JOIN data d USING (file_id) GROUP BY h.file_id
), presence AS (
  SELECT d.file_id, r.p,
         bool_or(d.fields[r.p] IS NOT NULL AND d.fields[r.p] <> '' AND d.fields[r.p] NOT IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '<NA>')) AS present
  FROM data d, range(1, (SELECT column_count FROM contract) + 1) r(p)
  GROUP BY d.file_id, r.p
), flags AS (
  SELECT file_id, list(present ORDER BY p) AS flags FROM presence GROUP BY file_id
), rows_per_file AS (
  SELECT file_id, count(*) AS data_rows FROM data GROUP BY file_id
), nulls AS (
  SELECT h.file_id, coalesce(r.data_rows, 0) AS data_rows,
         CASE WHEN f.flags IS NULL THEN h.header_fields
              ELSE [h.header_fields[i] FOR i IN range(1, h.n_columns + 1) IF NOT f.flags[i]] END AS null_columns
  FROM headers h, contract c
  LEFT JOIN flags f ON f.file_id = h.file_id
  LEFT JOIN rows_per_file r ON r.file_id = h.file_id
  WHERE h.n_columns = c.column_count
), verdicts AS (
  SELECT b.file_id, b.batch_id, b.file_name,
         CASE WHEN NOT regexp_full_match(b.file_name, c.pattern) THEN 'name'
              WHEN b.size_bytes = 0 THEN 'empty'
              WHEN h.n_columns IS NULL OR h.n_columns <> c.column_count THEN 'column_count'
              WHEN list_sort(h.header_fields) <> c.sorted_names THEN 'header'
              WHEN len(n.null_columns) > 0 THEN 'all_null_column'
              WHEN x.bad_lines > 0 THEN 'malformed' END AS reason
  FROM batch_files b, contract c
  LEFT JOIN headers h ON h.file_id = b.file_id
  LEFT JOIN nulls n ON n.file_id = b.file_id
  LEFT JOIN bad x ON x.file_id = b.file_id
)
SELECT file_id, data_rows, null_columns, len(null_columns) = 0 AS all_null_ok FROM nulls
