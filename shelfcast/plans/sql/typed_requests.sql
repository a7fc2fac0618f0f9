WITH t AS (
  SELECT request_id, Item_Identifier, Item_Fat_Content, Item_Type, Outlet_Identifier, Outlet_Size,
         Outlet_Location_Type, Outlet_Type,
         regexp_replace(Item_Weight, '^\s+|\s+$', '', 'g') AS w,
         regexp_replace(Item_Visibility, '^\s+|\s+$', '', 'g') AS v,
         regexp_replace(Item_MRP, '^\s+|\s+$', '', 'g') AS m,
         regexp_replace(Outlet_Establishment_Year, '^\s+|\s+$', '', 'g') AS y,
         Item_Weight IS NULL AS w_null, Item_Visibility IS NULL AS v_null, Item_MRP IS NULL AS m_null,
         Outlet_Establishment_Year IS NULL AS y_null
  FROM form_requests
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(w, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(w, '(?i)([+-]?(inf|infinity)|nan)') THEN TRY_CAST(w AS DOUBLE) END AS Item_Weight,
    CASE WHEN regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(v, '(?i)([+-]?(inf|infinity)|nan)') THEN TRY_CAST(v AS DOUBLE) END AS Item_Visibility,
    CASE WHEN regexp_full_match(m, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           OR regexp_full_match(m, '(?i)([+-]?(inf|infinity)|nan)') THEN TRY_CAST(m AS DOUBLE) END AS Item_MRP,
    CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS Outlet_Establishment_Year
  FROM t
)
SELECT request_id, Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP,
       Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type,
       CASE WHEN Item_Identifier IS NULL THEN 'Item_Identifier'
            WHEN Item_Weight IS NULL THEN 'Item_Weight'
            WHEN Item_Fat_Content IS NULL THEN 'Item_Fat_Content'
            WHEN Item_Visibility IS NULL THEN 'Item_Visibility'
            WHEN Item_Type IS NULL THEN 'Item_Type'
            WHEN Item_MRP IS NULL THEN 'Item_MRP'
            WHEN Outlet_Identifier IS NULL THEN 'Outlet_Identifier'
            WHEN Outlet_Establishment_Year IS NULL THEN 'Outlet_Establishment_Year'
            WHEN Outlet_Size IS NULL THEN 'Outlet_Size'
            WHEN Outlet_Location_Type IS NULL THEN 'Outlet_Location_Type'
            WHEN Outlet_Type IS NULL THEN 'Outlet_Type' END AS error
FROM p
