-- Stock rows with their sales side by side; those without a sale stay once.
SELECT place.store_location, sale.sale_id, named.product_name, stock.stock_on_hand, sale.units, sale.sale_date, place.store_city,
       CAST(year(sale.sale_date) AS INTEGER) AS year, CAST(month(sale.sale_date) AS INTEGER) AS month,
       CAST(day(sale.sale_date) AS INTEGER) AS day
FROM toy_sales sale
RIGHT JOIN stock_levels stock USING (store_id, product_id)
LEFT JOIN toy_products named USING (product_id)
LEFT JOIN toy_stores place USING (store_id)
