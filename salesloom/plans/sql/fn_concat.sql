SELECT contact_id, first_name || ' ' || middle_name AS first_and_middle FROM person_contact
