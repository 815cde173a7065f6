-- Every single unit given or needed gets a place in its line; equal places meet.
WITH held AS (
    SELECT store_city, store_id, product_id, MAX(stock_on_hand) AS stock
    FROM stock_levels JOIN toy_stores USING (store_id)
    WHERE stock_on_hand IS NOT NULL
    GROUP BY ALL
),
recent AS (
    SELECT store_id, product_id, SUM(units) AS units FROM toy_sales
    WHERE sale_date > (SELECT MAX(sale_date) FROM toy_sales) - 90
    GROUP BY ALL
),
given AS (SELECT store_city, store_id, product_id, stock AS units FROM held ANTI JOIN toy_sales USING (store_id, product_id) WHERE stock > 0),
needed AS (SELECT store_city, store_id, product_id, units FROM held JOIN recent USING (store_id, product_id) WHERE stock <= 0 AND units > 0),
given_units AS (
    SELECT store_city, product_id, store_id, row_number() OVER (PARTITION BY store_city, product_id ORDER BY store_id) AS place
    FROM (SELECT *, unnest(range(CAST(units AS BIGINT))) FROM given)
),
needed_units AS (
    SELECT store_city, product_id, store_id, row_number() OVER (PARTITION BY store_city, product_id ORDER BY store_id) AS place
    FROM (SELECT *, unnest(range(CAST(units AS BIGINT))) FROM needed)
)
SELECT g.store_city, g.product_id, g.store_id AS from_store_id, n.store_id AS to_store_id, COUNT(*) AS units
FROM given_units g JOIN needed_units n USING (store_city, product_id, place)
GROUP BY ALL
