-- Mean daily sales by weekday (Monday = 0), by month and by year.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
)
SELECT 'day_of_week' AS grain, CAST(isodow(date) - 1 AS INTEGER) AS value, count(*) AS rows, avg(sales) AS mean_sales FROM clean GROUP BY 2
UNION ALL
SELECT 'month', CAST(month(date) AS INTEGER), count(*), avg(sales) FROM clean GROUP BY 2
UNION ALL
SELECT 'year', CAST(year(date) AS INTEGER), count(*), avg(sales) FROM clean GROUP BY 2
