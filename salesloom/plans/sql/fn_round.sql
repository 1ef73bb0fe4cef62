SELECT DISTINCT order_id, revision_number,
       CAST(round(total_due, 1) AS DECIMAL(38,1)) AS r1, CAST(round(total_due, 2) AS DECIMAL(38,2)) AS r2,
       CAST(round(total_due, 3) AS DECIMAL(38,3)) AS r3
FROM sales_order_header
