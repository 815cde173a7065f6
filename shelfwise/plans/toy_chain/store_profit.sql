WITH products AS (
    SELECT product_id, product_name, product_category,
           CAST(ROUND(TRY_CAST(regexp_replace(product_cost, '[$,\s]', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS product_cost,
           CAST(ROUND(TRY_CAST(regexp_replace(product_price, '[$,\s]', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS product_price
    FROM toy_products
),
per_store AS (
    SELECT s.store_id, SUM(s.units) AS units_sold, SUM((p.product_price - p.product_cost) * s.units) AS profit
    FROM toy_sales s LEFT JOIN products p ON s.product_id = p.product_id
    GROUP BY s.store_id
)
SELECT ps.store_id, st.store_name, st.store_city, st.store_location,
       CAST(ps.units_sold AS BIGINT) AS units_sold, CAST(ps.profit AS DECIMAL(38,2)) AS profit
FROM per_store ps LEFT JOIN toy_stores st ON ps.store_id = st.store_id
ORDER BY profit DESC NULLS LAST
