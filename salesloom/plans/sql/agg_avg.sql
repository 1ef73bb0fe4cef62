SELECT tax_type,
       CAST((2 * CAST(sum(tax_rate) * 10000 AS HUGEINT) + count(tax_rate)) // (2 * count(tax_rate)) AS DECIMAL(38,0))
         * CAST(0.0001 AS DECIMAL(5,4)) AS mean_rate
FROM sales_tax_rate GROUP BY tax_type
