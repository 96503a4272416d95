-- Day-by-day formula forecast of the holdout, each day's clipped median fed back (recursive CTE).
WITH RECURSIVE clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
),
folds AS (
  SELECT CAST(date_trunc('month', max(date) - 30) AS DATE) AS cutoff,
         CAST(max(date) - CAST(date_trunc('month', max(date) - 30) AS DATE) AS INTEGER) AS last_k
  FROM clean
),
hz AS (
  SELECT f.cutoff, c.store, c.item, CAST(c.date - f.cutoff AS INTEGER) AS k, c.sales
  FROM clean c JOIN folds f ON c.date >= f.cutoff AND c.date <= f.cutoff + f.last_k
),
series AS (SELECT DISTINCT cutoff, store, item FROM hz),
init AS (
  SELECT s.cutoff, s.store, s.item, list(c.sales ORDER BY g.i) AS buf
  FROM series s CROSS JOIN (SELECT CAST(unnest(range(30)) AS INTEGER) AS i) g
  LEFT JOIN clean c ON c.store = s.store AND c.item = s.item AND c.date = s.cutoff - 30 + g.i
  GROUP BY s.cutoff, s.store, s.item
),
rec(cutoff, store, item, k, buf, hk, actual, p60) AS (
  SELECT cutoff, store, item, -1, buf, NULL::INTEGER, NULL::DOUBLE, NULL::DOUBLE FROM init
  UNION ALL
  SELECT cutoff, store, item, k, list_append(buf, CASE WHEN hk IS NULL THEN NULL ELSE greatest(p60, 0.0) END),
         hk, actual, p60
  FROM (
    SELECT x.*,
      0.125 * coalesce(l1, m7, m30, 0) + 0.25 * coalesce(l7, m7, m30, 0) + 0.125 * coalesce(l30, m7, m30, 0)
      + 0.25 * coalesce(m7, m30, 0) + 0.25 * coalesce(m30, m7, 0)
      + 2 * (CASE WHEN isodow(x.cutoff + x.k) IN (5, 6) THEN 1 ELSE 0 END)
      + 4 * (CASE WHEN month(x.cutoff + x.k) * 100 + day(x.cutoff + x.k) IN (101, 213, 214, 703, 704, 1030, 1031, 1123, 1124, 1223, 1224, 1225, 1230, 1231) THEN 1 ELSE 0 END) AS p60
    FROM (
      SELECT r.cutoff, r.store, r.item, r.k + 1 AS k, r.buf, h.k AS hk, h.sales AS actual,
        r.buf[30 + r.k + 1 - 1 + 1] AS l1,
        r.buf[30 + r.k + 1 - 7 + 1] AS l7,
        r.buf[30 + r.k + 1 - 30 + 1] AS l30,
        list_avg(list_slice(r.buf, 30 + r.k + 1 - 7 + 1, 30 + r.k + 1)) AS m7,
        list_avg(list_slice(r.buf, 30 + r.k + 1 - 30 + 1, 30 + r.k + 1)) AS m30
      FROM rec r
      JOIN folds f ON f.cutoff = r.cutoff
      LEFT JOIN hz h ON h.cutoff = r.cutoff AND h.store = r.store AND h.item = r.item AND h.k = r.k + 1
      WHERE r.k + 1 <= f.last_k
    ) x
  ) y
),
fc AS (
  SELECT cutoff, CAST(cutoff + k AS DATE) AS date, store, item, actual AS sales,
    greatest(0.5 * p60 - 2, 0.0) AS lower_ci, greatest(p60, 0.0) AS predicted_sales, greatest(1.5 * p60 + 2, 0.0) AS upper_ci
  FROM rec WHERE hk IS NOT NULL
)
SELECT date, store, item, sales, lower_ci, predicted_sales, upper_ci FROM fc
