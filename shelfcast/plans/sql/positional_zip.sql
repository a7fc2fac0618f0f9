WITH l AS (
  SELECT row_number() OVER (ORDER BY record_id) AS pos, record_id, Item_Outlet_Sales FROM sales_history
), r AS (
  SELECT row_number() OVER (ORDER BY request_id) AS pos, request_id, Item_Identifier FROM form_requests
)
SELECT l.pos, l.record_id, l.Item_Outlet_Sales, r.request_id, r.Item_Identifier
FROM l JOIN r USING (pos)
