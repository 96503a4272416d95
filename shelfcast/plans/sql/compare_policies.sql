-- Dynamic, fixed-buffer and equal-budget stock KPIs per run.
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
), b AS (SELECT run_date, avg(p98 - p60) AS buffer FROM ev WHERE p98 IS NOT NULL GROUP BY run_date),
s AS (
  SELECT ev.*, 'dynamic' AS pol, p98 AS stock FROM ev WHERE p98 IS NOT NULL
  UNION ALL SELECT ev.*, 'fixed_10', p60 + 10 FROM ev WHERE p98 IS NOT NULL
  UNION ALL SELECT ev.*, 'equal_budget', p60 + b.buffer FROM ev JOIN b USING (run_date) WHERE p98 IS NOT NULL
)
SELECT run_date, pol AS policy,
  CAST(trunc(round(sum(greatest(0.0, sales - stock)), 6)) AS BIGINT) AS lost_units,
  CAST(trunc(round(sum(greatest(0.0, stock - sales)), 6)) AS BIGINT) AS excess_units,
  CASE WHEN sum(sales) <> 0 THEN 100 * (sum(sales) - sum(greatest(0.0, sales - stock))) / sum(sales) END AS service_level_pct
FROM s GROUP BY run_date, pol
