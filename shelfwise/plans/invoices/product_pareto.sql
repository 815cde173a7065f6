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
scores AS (
    SELECT stock_code, CAST(COUNT(stock_code) * SUM(quantity) AS BIGINT) AS product_sales
    FROM clean
    WHERE is_cancelled = 0
    GROUP BY stock_code
),
totals AS (
    SELECT stock_code, product_sales, CAST(SUM(product_sales) OVER () AS BIGINT) AS all_sales
    FROM scores
),
shares AS (
    SELECT stock_code, product_sales, all_sales,
           CASE WHEN (all_sales) = 0 OR (all_sales) IS NULL OR (product_sales) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((product_sales) < 0) <> ((all_sales) < 0) THEN -1 ELSE 1 END) * ((2 * abs(product_sales)::HUGEINT * 10000000 + abs(all_sales)::HUGEINT) // (2 * abs(all_sales)::HUGEINT)) AS DECIMAL(30,0)) * 0.00001 AS DECIMAL(10,5)) END AS sales_ptc
    FROM totals
)
SELECT stock_code, product_sales, all_sales, sales_ptc,
       CAST(SUM(sales_ptc) OVER (ORDER BY product_sales DESC) AS DECIMAL(20,5)) AS cum_sales
FROM shares
ORDER BY product_sales DESC
