WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
monthly AS (
    SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS order_month,
           t.country_code, t.name AS region,
           count(c.order_id) AS number_of_orders,
           count(DISTINCT c.customer_id) AS number_customers,
           count(DISTINCT c.sales_person_id) AS number_sales_people,
           CAST(round(sum(c.total_due), 2) AS DECIMAL(38,2)) AS total_w_tax
    FROM cur c JOIN sales_territory t ON c.territory_id = t.territory_id
    GROUP BY 1, 2, 3
),
top AS (
    SELECT province_id, max(tax_rate) AS tax_rate FROM sales_tax_rate GROUP BY province_id
),
taxp AS (
    SELECT sp.country_code, count(sp.province_id) AS provinces, count(top.tax_rate) AS provinces_w_tax,
           CASE WHEN count(top.tax_rate) = 0 THEN NULL ELSE
             CAST((CAST(sum(top.tax_rate) * 10000 AS HUGEINT) + 500 * count(top.tax_rate))
                  // (1000 * count(top.tax_rate)) AS DOUBLE) / 10 END AS mean_tax_rate,
           CAST((200 * count(top.tax_rate) + count(sp.province_id)) // (2 * count(sp.province_id)) AS DOUBLE)
             / 100 AS perc_provinces_w_tax
    FROM state_province sp LEFT JOIN top ON top.province_id = sp.province_id
    GROUP BY sp.country_code
)
, ranked AS (
    SELECT m.order_month, m.country_code, m.region, m.number_of_orders, m.number_customers, m.number_sales_people, m.total_w_tax,
           rank() OVER (PARTITION BY m.country_code ORDER BY m.total_w_tax DESC) AS country_sales_rank,
           CAST(sum(m.total_w_tax) OVER (PARTITION BY m.region ORDER BY m.order_month) AS DECIMAL(38,2)) AS cumulative_sum
    FROM monthly m
    WHERE m.country_code = 'FR'
)
SELECT r.*, taxp.mean_tax_rate, taxp.perc_provinces_w_tax
FROM ranked r JOIN taxp ON r.country_code = taxp.country_code
