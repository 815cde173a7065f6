WITH sold AS (
    SELECT store_id, product_id, sale_date, COUNT(*) AS times, SUM(units) AS units FROM toy_sales GROUP BY ALL
),
outs AS (
    SELECT store_location, store_city, product_name, sale_date
    FROM sold
    JOIN stock_levels USING (store_id, product_id)
    LEFT JOIN toy_stores USING (store_id)
    LEFT JOIN toy_products USING (product_id)
    GROUP BY ALL
    HAVING SUM(stock_on_hand * times) = SUM(sold.units)
),
nexts AS (
    SELECT product_name, sale_date, LEAD(sale_date) OVER (PARTITION BY store_location, store_city, product_name ORDER BY sale_date) AS next_out
    FROM outs
),
spans AS (
    SELECT product_name, next_out IS NOT NULL AS closed,
           CAST(COALESCE(next_out, (SELECT MAX(sale_date) FROM toy_sales)) - sale_date AS INTEGER) AS days
    FROM nexts
),
steps AS (
    SELECT e.product_name, e.days, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE s.closed AND s.days = e.days) AS stockouts
    FROM (SELECT DISTINCT product_name, days FROM spans WHERE closed) e
    JOIN spans s ON s.product_name IS NOT DISTINCT FROM e.product_name AND s.days >= e.days
    GROUP BY ALL
)
SELECT a.product_name, a.days, any_value(a.at_risk) AS at_risk, any_value(a.stockouts) AS stockouts,
       product(1 - b.stockouts / b.at_risk) AS survival
FROM steps a JOIN steps b ON a.product_name IS NOT DISTINCT FROM b.product_name AND b.days <= a.days
GROUP BY a.product_name, a.days
