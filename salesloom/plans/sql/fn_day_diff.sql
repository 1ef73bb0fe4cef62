SELECT DISTINCT order_id, revision_number, CAST(CAST(modified_date AS DATE) - CAST(order_date AS DATE) AS BIGINT) AS days FROM sales_order_header
