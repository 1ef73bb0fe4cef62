WITH ident AS (
    SELECT i.customer_id, p.first_name, p.last_name,
           p.first_name || ' ' || p.last_name AS full_name,
           CASE WHEN p.title IS NULL THEN 'Dear ' || p.last_name
                ELSE p.title || '. ' || p.last_name END AS addressing_title,
           p.email, p.phone, a.account_number, a.customer_type
    FROM individual_customer i
    LEFT JOIN person_contact p ON i.contact_id = p.contact_id
    LEFT JOIN customer_account a ON i.customer_id = a.customer_id
)
SELECT * FROM ident
