WITH amounts AS (
    SELECT product_id,
           CAST(TRY_CAST(regexp_replace(product_price, '[$,\s]', '', 'g') AS DECIMAL(20,4)) AS DECIMAL(10,2))
           - CAST(TRY_CAST(regexp_replace(product_cost, '[$,\s]', '', 'g') AS DECIMAL(20,4)) AS DECIMAL(10,2)) AS margin
    FROM toy_products
),
sold AS (SELECT store_id, product_id, SUM(units) AS units_sold FROM toy_sales GROUP BY ALL HAVING SUM(units) > 0)
SELECT store_id, product_id, CAST(units_sold AS BIGINT) AS units_sold, units_sold / span.days AS lost_units_per_day,
       units_sold / span.days * CAST(margin AS DOUBLE) AS lost_profit_per_day
FROM sold
LEFT JOIN amounts USING (product_id)
CROSS JOIN (SELECT MAX(sale_date) - MIN(sale_date) + 1 AS days FROM toy_sales) span
WHERE (SELECT MAX(stock_on_hand) FROM stock_levels l WHERE l.store_id = sold.store_id AND l.product_id = sold.product_id) <= 0
