, tiers(tier) AS (VALUES ('below'), ('mid'), ('above'))
, tagged AS (
  SELECT CASE WHEN global_sales < 1700000 THEN 'below' WHEN global_sales <= 5000000 THEN 'mid' ELSE 'above' END AS tier,
         global_sales FROM fact
)
SELECT t.tier, count(x.global_sales) AS title_count, CAST(coalesce(sum(x.global_sales), 0) AS BIGINT) AS tier_sales,
       100.0 * coalesce(sum(x.global_sales), 0) / nullif((SELECT sum(global_sales) FROM fact), 0) AS sales_share
FROM tiers t LEFT JOIN tagged x ON x.tier = t.tier
GROUP BY t.tier
