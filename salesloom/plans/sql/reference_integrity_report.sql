SELECT 'individual_customer.customer_id -> customer_account.customer_id' AS link, count(*) AS rows,
       count(*) FILTER (WHERE x.customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_account WHERE customer_id IS NOT NULL)) AS orphans,
       count(DISTINCT x.customer_id) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_account WHERE customer_id IS NOT NULL)) AS orphan_keys
FROM individual_customer x
UNION ALL
SELECT 'customer_address.customer_id -> customer_account.customer_id' AS link, count(*) AS rows,
       count(*) FILTER (WHERE x.customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_account WHERE customer_id IS NOT NULL)) AS orphans,
       count(DISTINCT x.customer_id) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_account WHERE customer_id IS NOT NULL)) AS orphan_keys
FROM customer_address x
UNION ALL
SELECT 'sales_order_header.customer_id -> customer_account.customer_id' AS link, count(*) AS rows,
       count(*) FILTER (WHERE x.customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_account WHERE customer_id IS NOT NULL)) AS orphans,
       count(DISTINCT x.customer_id) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_account WHERE customer_id IS NOT NULL)) AS orphan_keys
FROM sales_order_header x
UNION ALL
SELECT 'individual_customer.contact_id -> person_contact.contact_id' AS link, count(*) AS rows,
       count(*) FILTER (WHERE x.contact_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.contact_id IS NOT NULL AND x.contact_id NOT IN (SELECT contact_id FROM person_contact WHERE contact_id IS NOT NULL)) AS orphans,
       count(DISTINCT x.contact_id) FILTER (WHERE x.contact_id IS NOT NULL AND x.contact_id NOT IN (SELECT contact_id FROM person_contact WHERE contact_id IS NOT NULL)) AS orphan_keys
FROM individual_customer x
UNION ALL
SELECT 'customer_address.address_id -> postal_address.address_id' AS link, count(*) AS rows,
       count(*) FILTER (WHERE x.address_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.address_id IS NOT NULL AND x.address_id NOT IN (SELECT address_id FROM postal_address WHERE address_id IS NOT NULL)) AS orphans,
       count(DISTINCT x.address_id) FILTER (WHERE x.address_id IS NOT NULL AND x.address_id NOT IN (SELECT address_id FROM postal_address WHERE address_id IS NOT NULL)) AS orphan_keys
FROM customer_address x
UNION ALL
SELECT 'postal_address.province_id -> state_province.province_id' AS link, count(*) AS rows,
       count(*) FILTER (WHERE x.province_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.province_id IS NOT NULL AND x.province_id NOT IN (SELECT province_id FROM state_province WHERE province_id IS NOT NULL)) AS orphans,
       count(DISTINCT x.province_id) FILTER (WHERE x.province_id IS NOT NULL AND x.province_id NOT IN (SELECT province_id FROM state_province WHERE province_id IS NOT NULL)) AS orphan_keys
FROM postal_address x
UNION ALL
SELECT 'sales_tax_rate.province_id -> state_province.province_id' AS link, count(*) AS rows,
       count(*) FILTER (WHERE x.province_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.province_id IS NOT NULL AND x.province_id NOT IN (SELECT province_id FROM state_province WHERE province_id IS NOT NULL)) AS orphans,
       count(DISTINCT x.province_id) FILTER (WHERE x.province_id IS NOT NULL AND x.province_id NOT IN (SELECT province_id FROM state_province WHERE province_id IS NOT NULL)) AS orphan_keys
FROM sales_tax_rate x
UNION ALL
SELECT 'state_province.territory_id -> sales_territory.territory_id' AS link, count(*) AS rows,
       count(*) FILTER (WHERE x.territory_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.territory_id IS NOT NULL AND x.territory_id NOT IN (SELECT territory_id FROM sales_territory WHERE territory_id IS NOT NULL)) AS orphans,
       count(DISTINCT x.territory_id) FILTER (WHERE x.territory_id IS NOT NULL AND x.territory_id NOT IN (SELECT territory_id FROM sales_territory WHERE territory_id IS NOT NULL)) AS orphan_keys
FROM state_province x
UNION ALL
SELECT 'customer_account.territory_id -> sales_territory.territory_id' AS link, count(*) AS rows,
       count(*) FILTER (WHERE x.territory_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.territory_id IS NOT NULL AND x.territory_id NOT IN (SELECT territory_id FROM sales_territory WHERE territory_id IS NOT NULL)) AS orphans,
       count(DISTINCT x.territory_id) FILTER (WHERE x.territory_id IS NOT NULL AND x.territory_id NOT IN (SELECT territory_id FROM sales_territory WHERE territory_id IS NOT NULL)) AS orphan_keys
FROM customer_account x
UNION ALL
SELECT 'sales_order_header.territory_id -> sales_territory.territory_id' AS link, count(*) AS rows,
       count(*) FILTER (WHERE x.territory_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE x.territory_id IS NOT NULL AND x.territory_id NOT IN (SELECT territory_id FROM sales_territory WHERE territory_id IS NOT NULL)) AS orphans,
       count(DISTINCT x.territory_id) FILTER (WHERE x.territory_id IS NOT NULL AND x.territory_id NOT IN (SELECT territory_id FROM sales_territory WHERE territory_id IS NOT NULL)) AS orphan_keys
FROM sales_order_header x
