-- Only meals with a date have a lead.
WITH led AS (
    SELECT * FROM meal_invoices LEFT JOIN order_leads USING (order_id, company_id) WHERE invoice_date IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM meal_invoices WHERE invoice_date IS NULL
),
outcomes AS (SELECT led.*, sales_rep, sales_rep_id FROM led LEFT JOIN sales_team USING (company_id))
SELECT sales_rep_id, sales_rep, CAST(COUNT(*) AS BIGINT) AS meetings,
       CAST(COUNT(CASE WHEN converted = 1 THEN 1 END) AS BIGINT) AS conversions,
       CAST(SUM(CASE WHEN converted = 1 THEN order_value END) AS DECIMAL(22,2)) AS converted_value
FROM outcomes
GROUP BY sales_rep_id, sales_rep
