SELECT customer_id, count(*) AS links FROM customer_address GROUP BY customer_id
