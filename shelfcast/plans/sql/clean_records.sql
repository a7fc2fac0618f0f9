SELECT record_id, Item_Identifier, substring(Item_Identifier, 1, 2) AS Item_Prefix, Item_Weight,
       CASE WHEN substring(Item_Identifier, 1, 2) = 'NC' THEN 'Non Edible'
            WHEN Item_Fat_Content IN ('low fat', 'LF') THEN 'Low Fat'
            WHEN Item_Fat_Content = 'reg' THEN 'Regular'
            ELSE Item_Fat_Content END AS Item_Fat_Content,
       CASE WHEN Item_Visibility = 0 THEN NULL ELSE Item_Visibility END AS Item_Visibility,
       Item_MRP, Outlet_Identifier,
       CAST(2013 - Outlet_Establishment_Year AS INTEGER) AS Outlet_Age,
       CAST(CASE Outlet_Size WHEN 'Small' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS INTEGER)
         AS Outlet_Size,
       Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales
FROM sales_history
