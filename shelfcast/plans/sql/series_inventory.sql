-- Per series: first and last day, rows and missing days between them.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
)
SELECT store, item, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
  CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing_days
FROM clean GROUP BY store, item
