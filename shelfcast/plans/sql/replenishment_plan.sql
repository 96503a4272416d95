-- Expected sales, target stock and safety stock per series and day of every run.
WITH fc AS (
  SELECT DISTINCT run_date, store, item, date,
    CASE WHEN p5 < 0 THEN 0.0 ELSE p5 END AS p5,
    CASE WHEN p60 < 0 THEN 0.0 ELSE p60 END AS p60,
    CASE WHEN p98 < 0 THEN 0.0 ELSE p98 END AS p98
  FROM (SELECT run_date, store, item, date, p5, p60,
          CASE WHEN isnan(p98) THEN NULL ELSE p98 END AS p98 FROM demand_forecasts)
)
SELECT run_date, store, item, date, p60 AS expected_sales, p98 AS target_stock, p98 - p60 AS safety_stock FROM fc
