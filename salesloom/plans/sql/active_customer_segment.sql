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
),
ident AS (
    SELECT i.customer_id, p.first_name, p.last_name,
           p.first_name || ' ' || p.last_name AS full_name,
           CASE WHEN p.title IS NULL THEN 'Dear ' || p.last_name
                ELSE p.title || '. ' || p.last_name END AS addressing_title,
           p.email, p.phone, a.account_number, a.customer_type
    FROM individual_customer i
    LEFT JOIN person_contact p ON i.contact_id = p.contact_id
    LEFT JOIN customer_account a ON i.customer_id = a.customer_id
),
latest AS (
    SELECT customer_id, max(address_id) AS address_id FROM customer_address GROUP BY customer_id
),
today AS (SELECT max(date_last_order) AS as_of_date FROM roll),
prof AS (
    SELECT ident.*, ad.city, ad.address_line1, ad.address_line2, sp.name AS state,
           st.name AS territory_name, st.country_code, st.territory_group,
           r.number_of_orders, r.total_unrounded, r.date_last_order, today.as_of_date,
           CAST(CAST(today.as_of_date AS DATE) - CAST(r.date_last_order AS DATE) AS BIGINT) AS days_diff
    FROM roll r
    JOIN ident ON ident.customer_id = r.customer_id
    JOIN latest l ON l.customer_id = r.customer_id
    JOIN postal_address ad ON ad.address_id = l.address_id
    JOIN state_province sp ON ad.province_id = sp.province_id
    JOIN sales_territory st ON sp.territory_id = st.territory_id
    CROSS JOIN today
)
SELECT customer_id, first_name, last_name, full_name, addressing_title, email, phone,
       account_number, customer_type, city, address_line1,
       CASE WHEN strpos(address_line1, ' ') > 0
            THEN substr(address_line1, 1, strpos(address_line1, ' ') - 1) END AS address_no,
       CASE WHEN strpos(address_line1, ' ') > 0
            THEN substr(address_line1, strpos(address_line1, ' ') + 1) ELSE address_line1 END AS address_str,
       address_line2, state, territory_name AS country, number_of_orders, CAST(round(total_unrounded, 2) AS DECIMAL(38,2)) AS total_amount,
       date_last_order, as_of_date, days_diff, CASE WHEN days_diff >= 365 THEN 'INACTIVE' ELSE 'ACTIVE' END AS activity_status
FROM prof
WHERE NOT days_diff >= 365
  AND territory_name LIKE 'North%'
  AND (total_unrounded >= 2500 OR number_of_orders > 5)
ORDER BY country ASC NULLS FIRST, state ASC NULLS FIRST, date_last_order ASC NULLS FIRST
