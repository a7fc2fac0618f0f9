SELECT record_id, Item_Identifier, Outlet_Identifier, substring(Item_Identifier, 1, 2) AS Item_Prefix,
       CASE WHEN substring(Item_Identifier, 1, 2) = 'NC' THEN 'Non Edible'
            WHEN Item_Fat_Content IN ('low fat', 'LF') THEN 'Low Fat'
            WHEN Item_Fat_Content = 'reg' THEN 'Regular'
            ELSE Item_Fat_Content END AS Item_Fat_Content,
       Outlet_Type, Outlet_Location_Type,
       CAST(CASE Outlet_Size WHEN 'Small' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS INTEGER)
         AS Outlet_Size,
       Item_Weight,
       CASE WHEN Item_Visibility = 0 THEN NULL ELSE Item_Visibility END AS Item_Visibility,
       Item_MRP, CAST(2013 - Outlet_Establishment_Year AS INTEGER) AS Outlet_Age, Item_Outlet_Sales
FROM sales_history
WHERE Item_Outlet_Sales IS NOT NULL
