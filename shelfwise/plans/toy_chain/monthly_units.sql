SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(SUM(units) AS BIGINT) AS total_units_sold_month
FROM toy_sales
GROUP BY 1, 2
ORDER BY 1, 2
