WITH records AS (
  SELECT DISTINCT record_id, Outlet_Identifier, Item_Identifier, Item_Outlet_Sales FROM sales_history
  WHERE Item_Outlet_Sales > 0 AND isfinite(Item_Outlet_Sales)
), items AS (
  SELECT Outlet_Identifier, Item_Identifier, round(sum(Item_Outlet_Sales), 4) AS sales FROM records GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER best AS INTEGER) AS rank,
    (sum(sales) OVER best - sales) / sum(sales) OVER (PARTITION BY Outlet_Identifier) AS share_before
  FROM items
  WINDOW best AS (PARTITION BY Outlet_Identifier ORDER BY sales DESC, Item_Identifier ROWS UNBOUNDED PRECEDING)
)
SELECT Outlet_Identifier, Item_Identifier, sales, rank, share_before,
  CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS stock_class
FROM ranked
