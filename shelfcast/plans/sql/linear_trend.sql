-- Least-squares line of sales on days since 2021-01-01 per series.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
)
SELECT store, item, count(*) AS rows,
  CASE WHEN count(*) >= 2 THEN regr_slope(sales, CAST(date - DATE '2021-01-01' AS DOUBLE)) END AS slope,
  CASE WHEN count(*) >= 2 THEN regr_intercept(sales, CAST(date - DATE '2021-01-01' AS DOUBLE)) END AS intercept
FROM clean GROUP BY store, item
