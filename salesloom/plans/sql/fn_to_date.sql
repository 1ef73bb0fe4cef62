SELECT DISTINCT order_id, revision_number, CAST(order_date AS DATE) AS order_day FROM sales_order_header
