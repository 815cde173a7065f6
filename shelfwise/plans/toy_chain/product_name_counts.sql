SELECT product_name, CAST(COUNT(product_name) AS BIGINT) AS total_products
FROM toy_products
GROUP BY product_name
