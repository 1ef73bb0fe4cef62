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
)
SELECT ident.customer_id, ident.first_name, ident.last_name, ident.full_name, ident.addressing_title,
       ident.email, ident.phone, ident.account_number, ident.customer_type,
       ad.city, ad.address_line1, ad.address_line2, sp.name AS state, st.name AS country,
       coalesce(r.number_of_orders, 0) AS number_of_orders,
       CAST(round(coalesce(r.total_unrounded, 0), 3) AS DECIMAL(38,3)) AS total_amount,
       r.date_last_order,
       (SELECT max(date_last_order) FROM roll) AS as_of_date,
       CAST(CAST((SELECT max(date_last_order) FROM roll) AS DATE) - CAST(r.date_last_order AS DATE) AS BIGINT) AS days_diff,
       CASE WHEN r.date_last_order IS NULL THEN 'INACTIVE'
            WHEN CAST((SELECT max(date_last_order) FROM roll) AS DATE) - CAST(r.date_last_order AS DATE) >= 365
            THEN 'INACTIVE' ELSE 'ACTIVE' END AS activity_status
FROM ident
LEFT JOIN latest l ON l.customer_id = ident.customer_id
LEFT JOIN postal_address ad ON ad.address_id = l.address_id
LEFT JOIN state_province sp ON ad.province_id = sp.province_id
LEFT JOIN sales_territory st ON sp.territory_id = st.territory_id
LEFT JOIN roll r ON r.customer_id = ident.customer_id
