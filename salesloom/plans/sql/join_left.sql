SELECT i.contact_id, i.customer_id, p.last_name FROM individual_customer i LEFT JOIN person_contact p ON p.contact_id = i.contact_id
