SELECT store_city, CAST(COUNT(store_id) AS BIGINT) AS total_stores
FROM toy_stores
GROUP BY store_city
ORDER BY total_stores DESC
