-- Only meals with a date have a lead.
WITH led AS (
    SELECT * FROM meal_invoices LEFT JOIN order_leads USING (order_id, company_id) WHERE invoice_date IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM meal_invoices WHERE invoice_date IS NULL
)
SELECT order_id, invoice_date, meal_id, company_id, participants, meal_price, type_of_meal,
       led.company_name, order_value, sales_rep, sales_rep_id, converted
FROM led LEFT JOIN sales_team USING (company_id)
