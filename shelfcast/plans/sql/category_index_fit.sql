WITH cleaned AS (
  SELECT substring(Item_Identifier, 1, 2) AS Item_Prefix,
         CASE WHEN substring(Item_Identifier, 1, 2) = 'NC' THEN 'Non Edible'
              WHEN Item_Fat_Content IN ('low fat', 'LF') THEN 'Low Fat'
              WHEN Item_Fat_Content = 'reg' THEN 'Regular'
              ELSE Item_Fat_Content END AS Item_Fat_Content,
         Outlet_Identifier, Outlet_Type, Outlet_Location_Type
  FROM sales_history WHERE Item_Outlet_Sales IS NOT NULL
), pairs AS (
  SELECT 'Item_Prefix' AS column_name, Item_Prefix AS category FROM cleaned
  UNION ALL SELECT 'Item_Fat_Content', Item_Fat_Content FROM cleaned
  UNION ALL SELECT 'Outlet_Identifier', Outlet_Identifier FROM cleaned
  UNION ALL SELECT 'Outlet_Type', Outlet_Type FROM cleaned
  UNION ALL SELECT 'Outlet_Location_Type', Outlet_Location_Type FROM cleaned
), counts AS (
  SELECT column_name, category, count(*) AS frequency FROM pairs WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, category, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, category COLLATE "C") - 1
            AS INTEGER) AS index
FROM counts
