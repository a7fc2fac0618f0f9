WITH copies AS (
  SELECT record_id, count(*) AS copies FROM sales_history GROUP BY record_id HAVING count(*) > 1
), variants AS (
  SELECT record_id, count(*) AS variants FROM (SELECT DISTINCT * FROM sales_history) GROUP BY record_id
)
SELECT c.record_id, c.copies, v.variants = 1 AS identical
FROM copies c JOIN variants v USING (record_id)
