-- Lags exactly n calendar days back and means over the n days before.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
)
SELECT c.date, c.store, c.item, c.sales,
  l1.sales AS sales_lag_1, l7.sales AS sales_lag_7, l30.sales AS sales_lag_30,
  avg(c.sales) OVER (PARTITION BY c.store, c.item ORDER BY c.date
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS sales_rolling_mean_7,
  avg(c.sales) OVER (PARTITION BY c.store, c.item ORDER BY c.date
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS sales_rolling_mean_30
FROM clean c
LEFT JOIN clean l1 ON l1.store = c.store AND l1.item = c.item AND l1.date = c.date - 1
LEFT JOIN clean l7 ON l7.store = c.store AND l7.item = c.item AND l7.date = c.date - 7
LEFT JOIN clean l30 ON l30.store = c.store AND l30.item = c.item AND l30.date = c.date - 30
