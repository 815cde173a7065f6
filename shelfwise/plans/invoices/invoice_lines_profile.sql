SELECT 'invoice_no' AS column_name, CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(COUNT(*) - COUNT(invoice_no) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'stock_code' AS column_name, CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(COUNT(*) - COUNT(stock_code) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT stock_code) AS BIGINT) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'description' AS column_name, CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(COUNT(*) - COUNT(description) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT description) AS BIGINT) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'quantity' AS column_name, CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(COUNT(*) - COUNT(quantity) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT quantity) AS BIGINT) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'invoice_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(COUNT(*) - COUNT(invoice_date) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT invoice_date) AS BIGINT) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'unit_price' AS column_name, CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(COUNT(*) - COUNT(unit_price) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT unit_price) AS BIGINT) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'customer_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'country' AS column_name, CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(COUNT(*) - COUNT(country) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT country) AS BIGINT) AS distinct_count FROM invoice_lines
