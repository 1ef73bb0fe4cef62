WITH cuts AS (
    SELECT CAST(c AS DATE) AS cut
    FROM generate_series(date_trunc('month', (SELECT min(modified_date) FROM sales_order_header)), TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) g(c)
), known AS (
    SELECT c.cut, CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.total_due
    FROM cuts c JOIN sales_order_header o ON o.modified_date < c.cut
    QUALIFY row_number() OVER (PARTITION BY c.cut, o.order_id ORDER BY o.revision_number DESC, o.modified_date DESC) = 1
), listed AS (
    SELECT DISTINCT month, datediff('month', month, DATE '2024-07-01') - 1 AS age_months
    FROM known WHERE cut = DATE '2024-07-01' AND month < DATE '2024-07-01'
), ages AS (
    SELECT l.month, l.age_months, g.age, coalesce(sum(k.total_due), 0) AS total
    FROM listed l CROSS JOIN generate_series(0, 200) g(age)
    LEFT JOIN known k ON k.month = l.month AND datediff('month', l.month, k.cut) - 1 = g.age
    WHERE g.age <= l.age_months GROUP BY 1, 2, 3
), growth AS (
    SELECT a.age, CASE WHEN sum(a.total) = 0 THEN 1 ELSE CAST(sum(b.total) AS DOUBLE) / CAST(sum(a.total) AS DOUBLE) END AS factor
    FROM ages a JOIN ages b ON b.month = a.month AND b.age = a.age + 1 GROUP BY a.age
), expected AS (
    SELECT a.month, a.age_months, a.total,
           CAST(a.total AS DOUBLE) * coalesce((SELECT product(g.factor) FROM growth g WHERE g.age >= a.age_months), 1) AS expected_total
    FROM ages a WHERE a.age = a.age_months
)
SELECT month AS order_month, CAST(age_months AS INTEGER) AS age_months, CAST(total AS DECIMAL(38, 4)) AS known_total,
       expected_total, CASE WHEN expected_total <> 0 THEN CAST(total AS DOUBLE) / expected_total END AS completeness
FROM expected
