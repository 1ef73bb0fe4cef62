WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH))
           AS book_month
    FROM sales_order_header
), known AS (
    SELECT m.book_month, m.book_month + INTERVAL 1 MONTH AS ending, o.*
    FROM months m JOIN sales_order_header o ON o.modified_date < m.book_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY m.book_month, o.order_id ORDER BY o.revision_number DESC, o.modified_date DESC) = 1
)
SELECT CAST(k.book_month AS DATE) AS book_month, t.country_code, t.name AS region,
       count(*) AS open_orders, CAST(sum(k.total_due) AS DECIMAL(38, 4)) AS open_amount,
       count(*) FILTER (WHERE k.due_date < k.ending) AS overdue_orders
FROM known k JOIN sales_territory t ON t.territory_id = k.territory_id
WHERE k.order_date < k.ending AND (k.status = 1 OR (k.status = 5 AND k.ship_date >= k.ending))
GROUP BY 1, 2, 3
