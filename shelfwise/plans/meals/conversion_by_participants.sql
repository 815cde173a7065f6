-- Only meals with a date have a lead.
WITH led AS (
    SELECT * FROM meal_invoices LEFT JOIN order_leads USING (order_id, company_id) WHERE invoice_date IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM meal_invoices WHERE invoice_date IS NULL
),
outcomes AS (SELECT led.*, sales_rep, sales_rep_id FROM led LEFT JOIN sales_team USING (company_id)),
per AS (
    SELECT CAST(len(regexp_extract_all(participants, '''[^'']*''')) AS INTEGER) AS n_participants,
           CAST(COUNT(*) AS BIGINT) AS meetings, CAST(COUNT(converted) AS BIGINT) AS known,
           CAST(COUNT(CASE WHEN converted = 1 THEN 1 END) AS BIGINT) AS conversions
    FROM outcomes
    GROUP BY 1
)
SELECT n_participants, meetings, known, conversions, CASE WHEN (known) = 0 OR (known) IS NULL OR (conversions) IS NULL THEN NULL ELSE CAST(CAST((CASE WHEN ((conversions) < 0) <> ((known) < 0) THEN -1 ELSE 1 END) * ((2 * abs(conversions)::HUGEINT * 10000 + abs(known)::HUGEINT) // (2 * abs(known)::HUGEINT)) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) END AS conv_rate
FROM per
ORDER BY n_participants NULLS FIRST
