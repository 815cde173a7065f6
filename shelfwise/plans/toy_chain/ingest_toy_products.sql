WITH products AS (
    SELECT product_id, product_name, product_category,
           CAST(ROUND(TRY_CAST(regexp_replace(product_cost, '[$,\s]', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS product_cost,
           CAST(ROUND(TRY_CAST(regexp_replace(product_price, '[$,\s]', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS product_price
    FROM toy_products
)
SELECT p.* FROM products p JOIN toy_products r ON p.product_id = r.product_id
WHERE NOT (r.product_cost IS NOT NULL AND p.product_cost IS NULL)
  AND NOT (r.product_price IS NOT NULL AND p.product_price IS NULL)
