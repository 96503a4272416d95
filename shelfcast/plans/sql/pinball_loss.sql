-- Quantile loss per run and level, plus the mean of the three levels (level NULL).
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
), l AS (
  SELECT run_date, count(*) AS n_all,
    count(p5) AS n5, avg(greatest(0.05 * (sales - p5), (0.05 - 1) * (sales - p5))) AS l5,
    count(p60) AS n60, avg(greatest(0.6 * (sales - p60), (0.6 - 1) * (sales - p60))) AS l60,
    count(p98) AS n98, avg(greatest(0.98 * (sales - p98), (0.98 - 1) * (sales - p98))) AS l98
  FROM ev GROUP BY run_date
)
SELECT run_date, 0.05 AS level, n5 AS rows, l5 AS loss FROM l
UNION ALL SELECT run_date, 0.6, n60, l60 FROM l
UNION ALL SELECT run_date, 0.98, n98, l98 FROM l
UNION ALL SELECT run_date, NULL, n_all, (l5 + l60 + l98) / 3 FROM l
