WITH costs AS (
    SELECT product_id, CAST(TRY_CAST(regexp_replace(product_cost, '[$,\s]', '', 'g') AS DECIMAL(20,4)) AS DECIMAL(10,2)) AS cost
    FROM toy_products
),
span AS (SELECT MAX(sale_date) - MIN(sale_date) + 1 AS days FROM toy_sales),
held AS (SELECT store_id, product_id, MAX(COALESCE(stock_on_hand, 0)) AS stock FROM stock_levels GROUP BY ALL),
money AS (
    SELECT h.store_id, SUM(stock * cost) AS tied,
           SUM(stock * cost) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM toy_sales s WHERE s.store_id = h.store_id AND s.product_id = h.product_id)) AS idle
    FROM held h LEFT JOIN costs USING (product_id)
    GROUP BY ALL
),
sold AS (
    SELECT store_id, SUM(units * cost) AS cost_sold
    FROM toy_sales JOIN held USING (store_id, product_id) JOIN costs USING (product_id)
    GROUP BY ALL
),
figures AS (
    SELECT store_id, COALESCE(tied, 0) AS tied, COALESCE(idle, 0) AS idle,
           COALESCE(CAST(cost_sold AS DOUBLE) / (SELECT days FROM span), 0) AS daily
    FROM money LEFT JOIN sold USING (store_id)
)
SELECT store_id, store_name, store_city, CAST(tied AS DECIMAL(38,2)) AS money_tied_up, CAST(idle AS DECIMAL(38,2)) AS idle_money,
       daily AS daily_cost_sold, CASE WHEN daily > 0 THEN CAST(tied AS DOUBLE) / daily END AS days_of_stock
FROM figures LEFT JOIN toy_stores USING (store_id)
