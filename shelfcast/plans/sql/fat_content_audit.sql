SELECT Item_Fat_Content AS raw_value, substring(Item_Identifier, 1, 2) AS item_prefix, count(*) AS rows,
       CASE WHEN substring(Item_Identifier, 1, 2) = 'NC' THEN 'Non Edible'
            WHEN Item_Fat_Content IN ('low fat', 'LF') THEN 'Low Fat'
            WHEN Item_Fat_Content = 'reg' THEN 'Regular'
            ELSE Item_Fat_Content END AS cleaned_value
FROM sales_history
GROUP BY 1, 2
