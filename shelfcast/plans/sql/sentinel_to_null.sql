SELECT record_id, CASE WHEN Item_Visibility = 0 THEN NULL ELSE Item_Visibility END AS Item_Visibility
FROM sales_history
