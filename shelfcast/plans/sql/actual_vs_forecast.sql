-- Stored forecasts with a clean actual, clipped at zero, with the median forecast's residual.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
), fc AS (
  SELECT DISTINCT run_date, store, item, date,
    CASE WHEN p5 < 0 THEN 0.0 ELSE p5 END AS p5,
    CASE WHEN p60 < 0 THEN 0.0 ELSE p60 END AS p60,
    CASE WHEN p98 < 0 THEN 0.0 ELSE p98 END AS p98
  FROM (SELECT run_date, store, item, date, p5, p60,
          CASE WHEN isnan(p98) THEN NULL ELSE p98 END AS p98 FROM demand_forecasts)
),
ev AS (
  SELECT fc.run_date, fc.store, fc.item, fc.date, c.sales, fc.p5, fc.p60, fc.p98, c.sales - fc.p60 AS residual
  FROM fc JOIN clean c USING (store, item, date)
)
SELECT * FROM ev
