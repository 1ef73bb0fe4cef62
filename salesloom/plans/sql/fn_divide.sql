SELECT country_code, count(*) FILTER (WHERE is_only_state_province_flag) / count(*) AS flagged_share
FROM state_province GROUP BY 1
