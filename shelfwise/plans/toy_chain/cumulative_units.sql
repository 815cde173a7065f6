-- Every month is paired with the months up to it, whose units are then added up.
WITH months AS (
    SELECT date_trunc('month', sale_date) AS first_day, SUM(units) AS units FROM toy_sales GROUP BY ALL
)
SELECT CAST(year(m.first_day) AS INTEGER) AS year, CAST(month(m.first_day) AS INTEGER) AS month,
       CAST(any_value(m.units) AS BIGINT) AS total_units_sold_month,
       CAST(SUM(upto.units) FILTER (WHERE year(upto.first_day) = year(m.first_day)) AS BIGINT) AS cum_sum_total_units_sold_year,
       CAST(SUM(upto.units) AS BIGINT) AS cum_sum_total_units_sold
FROM months m JOIN months upto ON upto.first_day <= m.first_day
GROUP BY m.first_day
