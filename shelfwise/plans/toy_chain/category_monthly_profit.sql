WITH products AS (
    SELECT product_id, product_category,
           CAST(ROUND(TRY_CAST(regexp_replace(product_cost, '[$,\s]', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS product_cost,
           CAST(ROUND(TRY_CAST(regexp_replace(product_price, '[$,\s]', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS product_price
    FROM toy_products
)
SELECT p.product_category, CAST(year(s.sale_date) AS INTEGER) AS year, CAST(month(s.sale_date) AS INTEGER) AS month,
       CAST(SUM((p.product_price - p.product_cost) * s.units) AS DECIMAL(38,2)) AS profit,
       CAST(SUM(s.units) AS BIGINT) AS units_sold
FROM toy_sales s LEFT JOIN products p ON s.product_id = p.product_id
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
