WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT order_id, status, online_order_flag, total_due, revision_number FROM cur
WHERE NOT status >= 5 AND online_order_flag AND (total_due >= 1000 OR revision_number > 1)
