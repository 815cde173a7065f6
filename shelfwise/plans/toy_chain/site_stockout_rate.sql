WITH sold AS (
    SELECT store_id, product_id, sale_date, COUNT(*) AS times, SUM(units) AS units FROM toy_sales GROUP BY ALL
),
days AS (
    SELECT place.store_location, place.store_city, named.product_name, sold.sale_date,
           SUM(stock.stock_on_hand * sold.times) - SUM(sold.units) AS stock_left
    FROM sold
    JOIN stock_levels stock USING (store_id, product_id)
    LEFT JOIN toy_stores place USING (store_id)
    LEFT JOIN toy_products named USING (product_id)
    GROUP BY ALL
),
per_site AS (
    SELECT store_location, store_city, product_name, COUNT(*) AS selling_days,
           COUNT(CASE WHEN stock_left = 0 THEN 1 END) AS stockout_days
    FROM days
    GROUP BY store_location, store_city, product_name
)
SELECT store_location, store_city, product_name,
       CAST(selling_days AS BIGINT) AS selling_days, CAST(stockout_days AS BIGINT) AS stockout_days,
       CAST(CAST((2 * stockout_days::HUGEINT * 10000 + selling_days) // (2 * selling_days::HUGEINT) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS stockout_rate
FROM per_site
ORDER BY stockout_days DESC, store_location, store_city, product_name
