SELECT order_id, revision_number, order_date, due_date, ship_date, status, online_order_flag,
       customer_id, sales_person_id, territory_id, sub_total, tax_amt, freight, total_due, modified_date
FROM (SELECT DISTINCT * FROM sales_order_header
      WHERE order_id IS NOT NULL AND revision_number IS NOT NULL AND order_date IS NOT NULL
        AND customer_id IS NOT NULL AND total_due IS NOT NULL
        AND total_due IS NOT DISTINCT FROM sub_total + tax_amt + freight)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
