SELECT 'record_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE record_id IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans,
       count(*) FILTER (WHERE record_id = 0) AS zeros,
       CAST(0 AS BIGINT) AS blanks,
       count(DISTINCT record_id) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Item_Identifier' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Item_Identifier IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans,
       CAST(0 AS BIGINT) AS zeros,
       count(*) FILTER (WHERE Item_Identifier = '' OR regexp_matches(Item_Identifier, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS blanks,
       count(DISTINCT Item_Identifier) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Item_Weight' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Item_Weight IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(Item_Weight)) AS nans,
       count(*) FILTER (WHERE Item_Weight = 0) AS zeros,
       CAST(0 AS BIGINT) AS blanks,
       count(DISTINCT Item_Weight) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Item_Fat_Content' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Item_Fat_Content IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans,
       CAST(0 AS BIGINT) AS zeros,
       count(*) FILTER (WHERE Item_Fat_Content = '' OR regexp_matches(Item_Fat_Content, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS blanks,
       count(DISTINCT Item_Fat_Content) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Item_Visibility' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Item_Visibility IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(Item_Visibility)) AS nans,
       count(*) FILTER (WHERE Item_Visibility = 0) AS zeros,
       CAST(0 AS BIGINT) AS blanks,
       count(DISTINCT Item_Visibility) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Item_Type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Item_Type IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans,
       CAST(0 AS BIGINT) AS zeros,
       count(*) FILTER (WHERE Item_Type = '' OR regexp_matches(Item_Type, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS blanks,
       count(DISTINCT Item_Type) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Item_MRP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Item_MRP IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(Item_MRP)) AS nans,
       count(*) FILTER (WHERE Item_MRP = 0) AS zeros,
       CAST(0 AS BIGINT) AS blanks,
       count(DISTINCT Item_MRP) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Outlet_Identifier' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Outlet_Identifier IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans,
       CAST(0 AS BIGINT) AS zeros,
       count(*) FILTER (WHERE Outlet_Identifier = '' OR regexp_matches(Outlet_Identifier, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS blanks,
       count(DISTINCT Outlet_Identifier) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Outlet_Establishment_Year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Outlet_Establishment_Year IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans,
       count(*) FILTER (WHERE Outlet_Establishment_Year = 0) AS zeros,
       CAST(0 AS BIGINT) AS blanks,
       count(DISTINCT Outlet_Establishment_Year) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Outlet_Size' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Outlet_Size IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans,
       CAST(0 AS BIGINT) AS zeros,
       count(*) FILTER (WHERE Outlet_Size = '' OR regexp_matches(Outlet_Size, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS blanks,
       count(DISTINCT Outlet_Size) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Outlet_Location_Type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Outlet_Location_Type IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans,
       CAST(0 AS BIGINT) AS zeros,
       count(*) FILTER (WHERE Outlet_Location_Type = '' OR regexp_matches(Outlet_Location_Type, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS blanks,
       count(DISTINCT Outlet_Location_Type) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Outlet_Type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Outlet_Type IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans,
       CAST(0 AS BIGINT) AS zeros,
       count(*) FILTER (WHERE Outlet_Type = '' OR regexp_matches(Outlet_Type, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS blanks,
       count(DISTINCT Outlet_Type) AS distinct_values
FROM sales_history
UNION ALL
SELECT 'Item_Outlet_Sales' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Item_Outlet_Sales IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(Item_Outlet_Sales)) AS nans,
       count(*) FILTER (WHERE Item_Outlet_Sales = 0) AS zeros,
       CAST(0 AS BIGINT) AS blanks,
       count(DISTINCT Item_Outlet_Sales) AS distinct_values
FROM sales_history
