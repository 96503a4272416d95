-- Clean rows split at the first day of the month holding max(date) - 30 days.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
), cut AS (SELECT CAST(date_trunc('month', max(date) - 30) AS DATE) AS cutoff FROM clean)
SELECT date, store, item, sales, CASE WHEN date >= cutoff THEN 'test' ELSE 'train' END AS split, cutoff
FROM clean, cut
