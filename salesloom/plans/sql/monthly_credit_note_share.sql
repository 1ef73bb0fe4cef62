WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
), agg AS (
    SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS order_month, t.country_code, t.name AS region,
           CAST(coalesce(sum(c.total_due) FILTER (WHERE c.total_due > 0), 0) AS DECIMAL(38,4)) AS gross_revenue,
           CAST(coalesce(sum(-c.total_due) FILTER (WHERE c.total_due < 0), 0) AS DECIMAL(38,4)) AS credit_notes,
           count(*) FILTER (WHERE c.total_due < 0) AS credit_note_count
    FROM cur c JOIN sales_territory t ON c.territory_id = t.territory_id
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN gross_revenue > 0 THEN CAST(credit_notes AS DOUBLE) / CAST(gross_revenue AS DOUBLE) END AS credit_share
FROM agg
