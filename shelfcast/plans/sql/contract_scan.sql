SELECT position, column_name, declared_type,
       CASE declared_type WHEN 'varchar' THEN 'string' WHEN 'float' THEN 'double' WHEN 'int' THEN 'int' END
         AS value_type,
       '^' || name_prefix || '_[0-9]{' || CAST(date_stamp_len AS VARCHAR) || '}_[0-9]{'
         || CAST(time_stamp_len AS VARCHAR) || '}[.]csv\z' AS name_pattern
FROM file_contract
