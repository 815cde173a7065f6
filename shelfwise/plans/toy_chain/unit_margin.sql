WITH products AS (
    SELECT product_id, product_name, product_category,
           CAST(ROUND(TRY_CAST(regexp_replace(product_cost, '[$,\s]', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS product_cost,
           CAST(ROUND(TRY_CAST(regexp_replace(product_price, '[$,\s]', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS product_price
    FROM toy_products
)
SELECT product_name, CAST(product_price - product_cost AS DECIMAL(11,2)) AS profit_per_product
FROM products
