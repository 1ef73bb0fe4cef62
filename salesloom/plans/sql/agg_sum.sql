WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
SELECT status, CAST(sum(total_due) AS DECIMAL(38,4)) AS total_due_sum FROM cur GROUP BY 1
