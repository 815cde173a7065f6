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
    SELECT country, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
           CAST(COUNT(*) FILTER (WHERE is_cancelled = 0) AS BIGINT) AS purchase_lines,
           CAST(COALESCE(SUM(quantity * unit_price) FILTER (WHERE is_cancelled = 0), 0) AS DECIMAL(38,2)) AS revenue,
           CAST(COUNT(*) FILTER (WHERE is_cancelled = 1) AS BIGINT) AS cancelled_lines,
           CAST(COALESCE(SUM(quantity * unit_price) FILTER (WHERE is_cancelled = 1), 0) AS DECIMAL(38,2)) AS cancelled_value
    FROM clean
    GROUP BY 1, 2, 3
)
SELECT country, year, month, purchase_lines, revenue, cancelled_lines, cancelled_value
FROM per_month
ORDER BY country NULLS FIRST, year NULLS FIRST, month NULLS FIRST
