WITH kept AS (
    SELECT invoice_no, stock_code, CAST(unit_price AS DECIMAL(10,2)) AS price
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND upper(left(invoice_no, 1)) <> 'C'
),
items AS (SELECT DISTINCT invoice_no, stock_code FROM kept WHERE price <> 0),
held AS (SELECT stock_code, COUNT(*) AS baskets FROM items GROUP BY ALL),
pairs AS (
    SELECT a.stock_code, b.stock_code AS bought_with, COUNT(*) AS baskets
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
    GROUP BY ALL
)
SELECT p.stock_code, p.bought_with, p.baskets, p.baskets / a.baskets AS confidence,
       p.baskets * total.n / (a.baskets * b.baskets) AS lift
FROM pairs p
JOIN held a ON a.stock_code = p.stock_code
JOIN held b ON b.stock_code = p.bought_with
CROSS JOIN (SELECT COUNT(DISTINCT invoice_no) AS n FROM items) total
WHERE p.baskets * 100 >= total.n
