WITH revs AS (
    SELECT DISTINCT order_id, revision_number, total_due, status FROM sales_order_header
), per AS (
    SELECT order_id, count(*) AS revisions,
           arg_min(total_due, revision_number) AS first_total_due, arg_max(total_due, revision_number) AS last_total_due,
           arg_min(status, revision_number) AS first_status, arg_max(status, revision_number) AS last_status
    FROM revs GROUP BY order_id HAVING count(*) > 1
), timing AS (
    SELECT order_id, count(*) AS rows, min(modified_date) AS first_modified, max(modified_date) AS last_modified
    FROM sales_order_header GROUP BY order_id
)
SELECT per.order_id, per.revisions, timing.rows, per.first_total_due, per.last_total_due,
       CAST(per.last_total_due - per.first_total_due AS DECIMAL(20,4)) AS delta,
       per.first_status, per.last_status, timing.first_modified, timing.last_modified
FROM per JOIN timing ON timing.order_id = per.order_id
