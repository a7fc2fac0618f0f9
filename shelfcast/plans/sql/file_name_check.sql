WITH rule AS (
  SELECT DISTINCT name_prefix || '_[0-9]{' || CAST(date_stamp_len AS VARCHAR) || '}_[0-9]{'
         || CAST(time_stamp_len AS VARCHAR) || '}[.]csv' AS pattern
  FROM file_contract
)
SELECT file_id, file_name, regexp_full_match(file_name, rule.pattern) AS name_ok
FROM batch_files, rule
