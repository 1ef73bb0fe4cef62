WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
)
, monthly AS (
    SELECT territory_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(round(sum(total_due), 2) AS DECIMAL(38,2)) AS total_w_tax
    FROM cur WHERE territory_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, rank() OVER (PARTITION BY territory_id ORDER BY total_w_tax DESC) AS month_rank FROM monthly
ORDER BY month_rank
