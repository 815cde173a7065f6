SELECT sale_id, sale_date, store_id, product_id, units FROM toy_sales
