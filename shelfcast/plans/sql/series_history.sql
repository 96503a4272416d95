-- The series with the most clean rows next to its latest stored forecasts, in date order.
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
top AS (SELECT store, item FROM clean GROUP BY store, item ORDER BY count(*) DESC, store, item LIMIT 1),
h AS (SELECT c.date, c.sales FROM clean c JOIN top USING (store, item)),
f AS (
  SELECT fc.date, arg_max({'v': p60}, run_date).v AS p60, arg_max({'v': p98}, run_date).v AS p98
  FROM fc JOIN top USING (store, item) GROUP BY fc.date
),
j AS (SELECT coalesce(h.date, f.date) AS date, h.sales, f.p60, f.p98 FROM h FULL JOIN f ON h.date = f.date)
SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS position, date, top.store, top.item, sales, p60, p98
FROM j, top
