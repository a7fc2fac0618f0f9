SELECT record_id, Item_Identifier, substring(Item_Identifier, 1, 2) AS Item_Prefix
FROM sales_history
