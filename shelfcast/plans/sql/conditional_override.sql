SELECT record_id, substring(Item_Identifier, 1, 2) AS Item_Prefix,
       CASE WHEN substring(Item_Identifier, 1, 2) = 'NC' THEN 'Non Edible'
            WHEN Item_Fat_Content IN ('low fat', 'LF') THEN 'Low Fat'
            WHEN Item_Fat_Content = 'reg' THEN 'Regular'
            ELSE Item_Fat_Content END AS Item_Fat_Content
FROM sales_history
