WITH monthly AS (
    SELECT p.product_category, CAST(year(s.sale_date) AS INTEGER) AS year, month(s.sale_date) AS month, s.units
    FROM toy_sales s LEFT JOIN toy_products p ON s.product_id = p.product_id
),
per_month AS (
    SELECT product_category, year, month, SUM(units) AS units
    FROM monthly
    GROUP BY product_category, year, month
)
SELECT product_category, year,
       CAST(SUM(CASE WHEN month = 1 THEN units END) AS BIGINT) AS m01,
       CAST(SUM(CASE WHEN month = 2 THEN units END) AS BIGINT) AS m02,
       CAST(SUM(CASE WHEN month = 3 THEN units END) AS BIGINT) AS m03,
       CAST(SUM(CASE WHEN month = 4 THEN units END) AS BIGINT) AS m04,
       CAST(SUM(CASE WHEN month = 5 THEN units END) AS BIGINT) AS m05,
       CAST(SUM(CASE WHEN month = 6 THEN units END) AS BIGINT) AS m06,
       CAST(SUM(CASE WHEN month = 7 THEN units END) AS BIGINT) AS m07,
       CAST(SUM(CASE WHEN month = 8 THEN units END) AS BIGINT) AS m08,
       CAST(SUM(CASE WHEN month = 9 THEN units END) AS BIGINT) AS m09,
       CAST(SUM(CASE WHEN month = 10 THEN units END) AS BIGINT) AS m10,
       CAST(SUM(CASE WHEN month = 11 THEN units END) AS BIGINT) AS m11,
       CAST(SUM(CASE WHEN month = 12 THEN units END) AS BIGINT) AS m12
FROM per_month
GROUP BY product_category, year
