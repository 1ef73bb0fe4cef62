SELECT DISTINCT order_id, revision_number, customer_id, order_date, modified_date,
       CAST(floor(date_diff('microsecond', order_date, modified_date) / 86400000000) AS BIGINT) AS lag_days
FROM sales_order_header
WHERE date_diff('microsecond', order_date, modified_date) > 30 * CAST(86400000000 AS BIGINT)
