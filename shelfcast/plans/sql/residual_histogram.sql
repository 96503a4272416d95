-- 30 equal-width residual bins per run, empty bins included.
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
), r AS (SELECT run_date, min(residual) AS lo, max(residual) AS hi FROM ev GROUP BY run_date),
b AS (
  SELECT ev.run_date,
    CASE WHEN r.hi = r.lo THEN 1
         ELSE least(CAST(floor((residual - r.lo) / ((r.hi - r.lo) / 30)) AS INTEGER) + 1, 30) END AS bin
  FROM ev JOIN r USING (run_date)
),
g AS (SELECT run_date, lo, hi, CAST(unnest(generate_series(1, 30)) AS INTEGER) AS bin FROM r)
SELECT g.run_date, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30) AS lower,
  CASE WHEN g.bin = 30 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 30) END AS upper,
  count(b.bin) AS count
FROM g LEFT JOIN b ON b.run_date = g.run_date AND b.bin = g.bin
GROUP BY g.run_date, g.bin, g.lo, g.hi
