SELECT record_id,
       CASE WHEN Item_Fat_Content IN ('low fat', 'LF') THEN 'Low Fat'
            WHEN Item_Fat_Content = 'reg' THEN 'Regular'
            ELSE Item_Fat_Content END AS Item_Fat_Content
FROM sales_history
