SELECT record_id, Item_Identifier, Item_Weight, Item_Visibility, Item_Type, Outlet_Identifier,
       Outlet_Establishment_Year, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales,
       upper(Item_Fat_Content) AS Item_Fat_Content, lower(Outlet_Size) AS Outlet_Size
FROM sales_history
