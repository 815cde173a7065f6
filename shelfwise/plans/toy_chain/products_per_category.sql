SELECT product_category, CAST(COUNT(product_category) AS BIGINT) AS total_categories
FROM toy_products
GROUP BY product_category
