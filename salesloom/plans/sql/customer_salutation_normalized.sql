WITH cleaned AS (
    SELECT i.customer_id, p.title,
           nullif(regexp_replace(p.title, '^\s+|[\s.]+$', '', 'g'), '') AS clean_title,
           p.first_name, p.last_name, p.email, p.phone, a.account_number, a.customer_type
    FROM individual_customer i
    LEFT JOIN person_contact p ON i.contact_id = p.contact_id
    LEFT JOIN customer_account a ON i.customer_id = a.customer_id
)
SELECT customer_id, title, clean_title, first_name, last_name,
       first_name || ' ' || last_name AS full_name,
       CASE WHEN clean_title IS NULL THEN 'Dear ' || last_name
            ELSE clean_title || '. ' || last_name END AS addressing_title,
       email, phone, account_number, customer_type
FROM cleaned
