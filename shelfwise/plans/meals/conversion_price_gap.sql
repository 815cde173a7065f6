-- Only meals with a date have a lead.
WITH led AS (
    SELECT * FROM meal_invoices LEFT JOIN order_leads USING (order_id, company_id) WHERE invoice_date IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM meal_invoices WHERE invoice_date IS NULL
),
outcomes AS (SELECT led.*, sales_rep, sales_rep_id FROM led LEFT JOIN sales_team USING (company_id)),
stats AS (
    SELECT type_of_meal, converted, CAST(COUNT(type_of_meal) AS BIGINT) AS total_meals,
           CAST(SUM(meal_price) AS DOUBLE) / NULLIF(COUNT(meal_price), 0) AS avg_meal_price
    FROM outcomes
    GROUP BY type_of_meal, converted
)
SELECT type_of_meal, converted, total_meals, avg_meal_price,
       avg_meal_price - LAG(avg_meal_price) OVER (PARTITION BY type_of_meal ORDER BY converted NULLS FIRST) AS diff_meal_price,
       total_meals * (avg_meal_price - LAG(avg_meal_price) OVER (PARTITION BY type_of_meal ORDER BY converted NULLS FIRST)) AS money_spend
FROM stats
ORDER BY type_of_meal, converted NULLS FIRST
