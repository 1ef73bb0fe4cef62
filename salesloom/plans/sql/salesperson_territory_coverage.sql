WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
), per_territory AS (
    SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS order_month, c.sales_person_id, c.territory_id,
           count(c.order_id) AS orders, sum(c.total_due) AS revenue
    FROM cur c JOIN sales_territory t ON t.territory_id = c.territory_id
    WHERE c.sales_person_id IS NOT NULL
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_month, sales_person_id ORDER BY revenue DESC, territory_id) AS pos
    FROM per_territory
)
SELECT order_month, sales_person_id, sum(orders) AS number_of_orders, count(*) AS territories,
       max(territory_id) FILTER (WHERE pos = 1) AS main_territory_id,
       CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN sum(revenue) > 0
            THEN CAST(sum(revenue) - max(revenue) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) END AS outside_share
FROM ranked GROUP BY 1, 2
