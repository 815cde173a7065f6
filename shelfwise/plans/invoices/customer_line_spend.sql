WITH first_copies AS (
    SELECT * EXCLUDE (invoice_date), min(CAST(invoice_date AS TIMESTAMP)) AS first_time
    FROM invoice_lines
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
clean AS (
    SELECT invoice_no, CAST(upper(left(invoice_no, 1)) = 'C' AS INTEGER) AS is_cancelled,
           stock_code, description, quantity, first_time AS invoice_date,
           CAST(unit_price AS DECIMAL(10,2)) AS unit_price, left(customer_id, 5) AS customer_id, country
    FROM first_copies
    WHERE CAST(unit_price AS DECIMAL(10,2)) IS DISTINCT FROM 0
),
per AS (
    SELECT customer_id, country,
           CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS total_amount,
           CAST(COUNT(DISTINCT invoice_date) AS BIGINT) AS total_transactions
    FROM clean
    GROUP BY customer_id, country
)
SELECT customer_id, country, total_amount,
       CASE WHEN ((total_transactions * 100)) = 0 OR ((total_transactions * 100)) IS NULL OR ((total_amount * 100)) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN (((total_amount * 100)) < 0) <> (((total_transactions * 100)) < 0) THEN -1 ELSE 1 END) * ((2 * abs((total_amount * 100))::HUGEINT * 100 + abs((total_transactions * 100))::HUGEINT) // (2 * abs((total_transactions * 100))::HUGEINT)) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_amount,
       total_transactions
FROM per
ORDER BY country, avg_amount DESC
