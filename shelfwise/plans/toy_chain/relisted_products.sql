-- All pairs of names, compared in full.
WITH forms AS (
    SELECT product_id, product_name, trim(regexp_replace(lower(product_name), '\s+', ' ', 'g')) AS form FROM toy_products
),
pieces AS (
    SELECT product_id, product_name,
           list_distinct([substring(form, i, 3) FOR i IN range(1, greatest(length(form) - 1, 2))]) AS pieces
    FROM forms
),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, a.product_name, b.product_name AS other_product_name,
           len(list_intersect(a.pieces, b.pieces)) AS common, len(a.pieces) + len(b.pieces) AS both_sizes
    FROM pieces a JOIN pieces b ON a.product_id < b.product_id
)
SELECT product_id, other_product_id, product_name, other_product_name, common / (both_sizes - common) AS similarity
FROM pairs
WHERE common * 10 >= 7 * (both_sizes - common)
