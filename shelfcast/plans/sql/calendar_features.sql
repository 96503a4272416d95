-- Clean sales with calendar parts (Monday = 0) and the holiday and shopping-day flags.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
)
SELECT date, store, item, sales,
  CAST(day(date) AS INTEGER) AS day,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
  CAST(month(date) AS INTEGER) AS month,
  CAST(year(date) AS INTEGER) AS year,
  CAST(CASE WHEN month(date) * 100 + day(date) IN (101, 213, 214, 703, 704, 1030, 1031, 1123, 1124, 1223, 1224, 1225, 1230, 1231) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
  CAST(CASE WHEN isodow(date) IN (5, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_shopping_day
FROM clean
