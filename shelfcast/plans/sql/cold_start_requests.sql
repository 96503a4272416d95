-- Requests whose series has no earlier row while the store has: the store's latest 30 rows fill in.
WITH clean AS (
  SELECT date, store, item, arg_max(sales, loaded_at) AS sales
  FROM daily_sales
  WHERE sales IS NOT NULL AND NOT isnan(sales)
  GROUP BY date, store, item
), req AS (
  SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(trim(date), '%Y-%m-%d')::DATE END AS day
  FROM (SELECT DISTINCT * FROM stock_requests)
), parsed AS (
  SELECT request_id, day AS date, store, item, coalesce(current_stock, 0) AS current_stock, received_at
  FROM req WHERE day IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL
), h AS (
  SELECT p.request_id, c.sales, row_number() OVER (PARTITION BY p.request_id ORDER BY c.date DESC) AS k
  FROM parsed p JOIN clean c ON c.store = p.store AND c.item = p.item AND c.date < p.date
), hs AS (
  SELECT request_id,
    max(sales) FILTER (WHERE k = 1) AS l1, max(sales) FILTER (WHERE k = 7) AS l7, max(sales) FILTER (WHERE k = 30) AS l30,
    avg(sales) FILTER (WHERE k <= 7) AS m7, avg(sales) FILTER (WHERE k <= 30) AS m30
  FROM h GROUP BY request_id
), st AS (
  SELECT p.request_id, c.sales, row_number() OVER (PARTITION BY p.request_id ORDER BY c.date DESC, c.item DESC) AS k
  FROM parsed p JOIN clean c ON c.store = p.store AND c.date < p.date
), sts AS (
  SELECT request_id, avg(sales) FILTER (WHERE k <= 30) AS fallback, CAST(count(*) FILTER (WHERE k <= 30) AS INTEGER) AS used
  FROM st GROUP BY request_id
)
SELECT p.request_id, p.store, p.item, p.date, sts.fallback AS fallback_mean, sts.used AS store_rows_used
FROM parsed p JOIN sts USING (request_id) LEFT JOIN hs USING (request_id)
WHERE hs.request_id IS NULL
