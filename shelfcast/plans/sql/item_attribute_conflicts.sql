SELECT * FROM (
  SELECT Item_Identifier, count(*) AS rows,
         count(DISTINCT CASE WHEN NOT isnan(Item_Weight) THEN Item_Weight END) AS weights,
         count(DISTINCT Item_MRP) AS prices,
         count(DISTINCT Item_Type) AS types,
         count(*) FILTER (WHERE Item_Weight IS NULL OR isnan(Item_Weight)) AS missing_weight
  FROM sales_history GROUP BY Item_Identifier
) WHERE weights > 1 OR prices > 1 OR types > 1
