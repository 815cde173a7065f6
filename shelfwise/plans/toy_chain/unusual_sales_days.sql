WITH bounds AS (SELECT MIN(sale_date) AS first_day, MAX(sale_date) AS last_day FROM toy_sales),
sold AS (
    SELECT product_category, sale_date, COALESCE(SUM(units), 0) AS units
    FROM toy_sales LEFT JOIN toy_products USING (product_id)
    GROUP BY ALL
),
days AS (
    SELECT c.product_category, CAST(d.day AS DATE) AS day, COALESCE(s.units, 0) AS units
    FROM (SELECT DISTINCT product_category FROM sold) c
    CROSS JOIN (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day FROM bounds) d
    LEFT JOIN sold s ON s.product_category IS NOT DISTINCT FROM c.product_category AND s.sale_date = d.day
),
usual AS (
    SELECT a.product_category, a.day, any_value(a.units) AS units, median(b.units) AS usual_units
    FROM days a JOIN days b
      ON a.product_category IS NOT DISTINCT FROM b.product_category AND abs(a.day - b.day) IN (7, 14, 21, 28)
    GROUP BY a.product_category, a.day
),
judged AS (
    SELECT a.product_category, a.day, any_value(a.units) AS units, any_value(a.usual_units) AS usual_units,
           median(abs(b.units - b.usual_units)) AS usual_deviation
    FROM usual a JOIN usual b
      ON a.product_category IS NOT DISTINCT FROM b.product_category AND abs(a.day - b.day) <= 28
    GROUP BY a.product_category, a.day
)
SELECT product_category, day AS sale_date, CAST(units AS BIGINT) AS units, usual_units, usual_deviation
FROM judged
WHERE abs(units - usual_units) > 5 * greatest(usual_deviation, 1)
