WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
roll AS (
    SELECT customer_id, count(order_id) AS number_of_orders,
           CAST(sum(total_due) AS DECIMAL(38,4)) AS total_unrounded,
           max(order_date) AS date_last_order
    FROM cur
    WHERE customer_id IN (SELECT customer_id FROM individual_customer)
    GROUP BY customer_id
)
, base AS (
    SELECT customer_id, number_of_orders, total_unrounded AS total_amount,
           CAST(CAST((SELECT max(date_last_order) FROM roll) AS DATE) - CAST(date_last_order AS DATE) AS BIGINT) AS days_diff
    FROM roll
), ranked AS (
    SELECT *, rank() OVER (ORDER BY days_diff DESC) AS rr, rank() OVER (ORDER BY number_of_orders) AS fr,
           rank() OVER (ORDER BY total_amount) AS mr, count(*) OVER () AS n
    FROM base
), scored AS (
    SELECT customer_id, days_diff, number_of_orders, total_amount,
           CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
           CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
           CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
    FROM ranked
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM scored
