SELECT record_id,
       CAST(CASE Outlet_Size WHEN 'Small' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS INTEGER)
         AS Outlet_Size
FROM sales_history
