WITH sites AS (
    SELECT i.store_id, i.product_id, i.stock_on_hand, st.store_location, st.store_city, p.product_name
    FROM stock_levels i
    LEFT JOIN toy_stores st ON i.store_id = st.store_id
    LEFT JOIN toy_products p ON i.product_id = p.product_id
),
pair_months AS (
    SELECT store_id, product_id, year(sale_date) AS year, month(sale_date) AS month, SUM(units) AS units
    FROM toy_sales
    GROUP BY 1, 2, 3, 4
),
stock_part AS (
    SELECT s.store_location, s.store_city, s.product_name, m.year, m.month, SUM(s.stock_on_hand) AS stock_available
    FROM sites s JOIN pair_months m ON s.store_id = m.store_id AND s.product_id = m.product_id
    GROUP BY 1, 2, 3, 4, 5
),
site_pairs AS (
    SELECT DISTINCT store_id, product_id, store_location, store_city, product_name FROM sites
),
units_part AS (
    SELECT s.store_location, s.store_city, s.product_name, m.year, m.month, SUM(m.units) AS units_sold
    FROM site_pairs s JOIN pair_months m ON s.store_id = m.store_id AND s.product_id = m.product_id
    GROUP BY 1, 2, 3, 4, 5
)
SELECT a.store_location, a.product_name, a.store_city, CAST(a.month AS INTEGER) AS month, CAST(a.year AS INTEGER) AS year,
       CAST(a.stock_available AS BIGINT) AS stock_available, CAST(u.units_sold AS BIGINT) AS units_sold,
       CAST(a.stock_available - u.units_sold AS BIGINT) AS stock_left
FROM stock_part a
JOIN units_part u
  ON a.store_location IS NOT DISTINCT FROM u.store_location AND a.store_city IS NOT DISTINCT FROM u.store_city
 AND a.product_name IS NOT DISTINCT FROM u.product_name AND a.year = u.year AND a.month = u.month
WHERE a.stock_available - u.units_sold = 0
ORDER BY 1, 3, 2, 5, 4
