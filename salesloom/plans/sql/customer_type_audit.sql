WITH typed AS (
    SELECT a.customer_id, a.customer_type AS stored_type, i.customer_id IS NOT NULL AS is_individual
    FROM customer_account a LEFT JOIN individual_customer i ON i.customer_id = a.customer_id
), listed AS (
    SELECT * FROM typed
    WHERE stored_type IS NULL OR stored_type NOT IN ('I', 'S') OR (stored_type = 'I' AND NOT is_individual)
       OR (stored_type = 'S' AND is_individual)
    UNION ALL
    SELECT i.customer_id, NULL, TRUE FROM individual_customer i
    WHERE i.customer_id NOT IN (SELECT customer_id FROM customer_account)
)
SELECT customer_id, stored_type,
       CASE WHEN upper(trim(stored_type)) IN ('I', 'S') THEN upper(trim(stored_type)) END AS clean_type,
       is_individual
FROM listed
