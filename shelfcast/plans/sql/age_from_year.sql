SELECT record_id, CAST(2013 - Outlet_Establishment_Year AS INTEGER) AS Outlet_Age
FROM sales_history
