WITH products AS (
    SELECT product_id, product_name, product_category,
           CAST(ROUND(TRY_CAST(regexp_replace(product_cost, '[$,\s]', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS product_cost,
           CAST(ROUND(TRY_CAST(regexp_replace(product_price, '[$,\s]', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS product_price
    FROM toy_products
),
per_name AS (
    SELECT st.store_city, p.product_name, SUM((p.product_price - p.product_cost) * s.units) AS profit
    FROM toy_sales s
    JOIN products p ON s.product_id = p.product_id
    JOIN toy_stores st ON s.store_id = st.store_id
    GROUP BY st.store_city, p.product_name
)
SELECT store_city, product_name, CAST(profit AS DECIMAL(38,2)) AS profit
FROM per_name
WHERE profit IS NOT NULL
QUALIFY profit = MAX(profit) OVER (PARTITION BY store_city)
