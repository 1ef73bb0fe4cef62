SELECT contact_id, CASE WHEN email_promotion > 0 THEN 'opted in' ELSE 'not opted in' END AS promotion FROM person_contact
