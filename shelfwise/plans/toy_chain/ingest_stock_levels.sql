SELECT store_id, product_id, stock_on_hand FROM stock_levels
