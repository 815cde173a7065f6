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
per_month AS (
    SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
           CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(is_cancelled) AS BIGINT) AS cancelled_lines
    FROM clean
    GROUP BY 1, 2
)
SELECT year, month, lines, cancelled_lines, CASE WHEN (lines) = 0 OR (lines) IS NULL OR (cancelled_lines) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((cancelled_lines) < 0) <> ((lines) < 0) THEN -1 ELSE 1 END) * ((2 * abs(cancelled_lines)::HUGEINT * 10000 + abs(lines)::HUGEINT) // (2 * abs(lines)::HUGEINT)) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) END AS cancel_rate
FROM per_month
ORDER BY year, month
