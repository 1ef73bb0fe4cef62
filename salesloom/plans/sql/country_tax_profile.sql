WITH top AS (
    SELECT province_id, max(tax_rate) AS tax_rate FROM sales_tax_rate GROUP BY province_id
),
taxp AS (
    SELECT sp.country_code, count(sp.province_id) AS provinces, count(top.tax_rate) AS provinces_w_tax,
           CASE WHEN count(top.tax_rate) = 0 THEN NULL ELSE
             CAST((CAST(sum(top.tax_rate) * 10000 AS HUGEINT) + 500 * count(top.tax_rate))
                  // (1000 * count(top.tax_rate)) AS DOUBLE) / 10 END AS mean_tax_rate,
           CAST((200 * count(top.tax_rate) + count(sp.province_id)) // (2 * count(sp.province_id)) AS DOUBLE)
             / 100 AS perc_provinces_w_tax
    FROM state_province sp LEFT JOIN top ON top.province_id = sp.province_id
    GROUP BY sp.country_code
)
SELECT country_code, provinces, provinces_w_tax, mean_tax_rate, perc_provinces_w_tax FROM taxp
