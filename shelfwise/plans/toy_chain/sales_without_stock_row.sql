SELECT s.store_id, s.product_id, CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(s.units) AS BIGINT) AS units,
       MIN(s.sale_date) AS first_date, MAX(s.sale_date) AS last_date
FROM toy_sales s
WHERE NOT EXISTS (SELECT 1 FROM stock_levels i WHERE i.store_id = s.store_id AND i.product_id = s.product_id)
GROUP BY s.store_id, s.product_id
