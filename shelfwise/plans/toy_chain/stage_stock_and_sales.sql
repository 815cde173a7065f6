SELECT 'stock_levels' AS table_name, COUNT(*) AS rows_stored, COUNT(DISTINCT (store_id, product_id)) AS store_products FROM stock_levels
UNION ALL
SELECT 'toy_sales', COUNT(*), COUNT(DISTINCT (store_id, product_id)) FROM toy_sales
