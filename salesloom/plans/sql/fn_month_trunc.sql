SELECT DISTINCT order_id, revision_number, date_trunc('month', order_date) AS month_ts FROM sales_order_header
