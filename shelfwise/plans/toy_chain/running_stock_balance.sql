-- Each day's balance starts from the last count up to that day.
WITH one_sale AS (SELECT max(struct_pack(d := sale_date, s := store_id, p := product_id, u := COALESCE(units, -2147483648))) AS r FROM toy_sales GROUP BY sale_id),
one_delivery AS (SELECT max(struct_pack(d := delivery_date, s := store_id, p := product_id, u := COALESCE(units, -2147483648))) AS r FROM stock_deliveries GROUP BY delivery_id),
moves AS (
    SELECT r.s AS store_id, r.p AS product_id, r.d AS day, 0 AS delivered, CASE WHEN r.u = -2147483648 THEN 0 ELSE r.u END AS sold FROM one_sale
    UNION ALL
    SELECT r.s, r.p, r.d, CASE WHEN r.u = -2147483648 THEN 0 ELSE r.u END, 0 FROM one_delivery
),
counts AS (
    SELECT store_id, product_id, count_date AS day, MAX(stock_on_hand) AS counted
    FROM stock_counts WHERE stock_on_hand IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT store_id, product_id, day, COALESCE(SUM(delivered), 0) AS delivered, COALESCE(SUM(sold), 0) AS sold, MAX(counted) AS counted
    FROM (SELECT * FROM moves UNION ALL BY NAME SELECT * FROM counts)
    GROUP BY ALL
),
based AS (
    SELECT d.*, c.day AS base_day, c.counted AS base
    FROM days d ASOF JOIN counts c ON d.store_id = c.store_id AND d.product_id = c.product_id AND d.day >= c.day
),
balances AS (
    SELECT *, base + COALESCE(SUM(CASE WHEN day > base_day THEN delivered - sold END)
                              OVER (PARTITION BY store_id, product_id, base_day ORDER BY day), 0) AS balance
    FROM based
)
SELECT store_id, product_id, day AS stock_date, CAST(delivered AS BIGINT) AS delivered, CAST(sold AS BIGINT) AS sold, counted,
       CAST(balance AS BIGINT) AS balance,
       CAST(LAG(balance) OVER (PARTITION BY store_id, product_id ORDER BY day) + delivered - sold - counted AS BIGINT) AS missing
FROM balances
