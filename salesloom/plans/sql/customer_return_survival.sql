WITH cur AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_date DESC) = 1
), days AS (
    SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM cur
    WHERE customer_id IN (SELECT customer_id FROM individual_customer)
), waits AS (
    SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM days
), lengths AS (
    SELECT coalesce(next, (SELECT max(day) FROM days)) - day AS length, next IS NOT NULL AS returned FROM waits
), every_day AS (
    SELECT unnest(range(1, (SELECT max(length) FROM lengths) + 1)) AS d
), counted AS (
    SELECT e.d, count(*) AS at_risk, count(*) FILTER (WHERE l.length = e.d AND l.returned) AS returned
    FROM every_day e JOIN lengths l ON l.length >= e.d GROUP BY e.d
), survival AS (
    SELECT *, product(1 - returned / at_risk) OVER (ORDER BY d) AS still_away FROM counted
)
SELECT CAST(d AS INTEGER) AS days_since_order, at_risk, returned, still_away,
       1 - lead(still_away, 365) OVER (ORDER BY d) / nullif(still_away, 0) AS return_within_365
FROM survival
