SELECT record_id, Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_MRP,
       Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type,
       Item_Outlet_Sales
FROM sales_history
