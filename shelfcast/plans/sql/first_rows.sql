SELECT * FROM sales_history ORDER BY record_id LIMIT 20
