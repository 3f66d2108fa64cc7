WITH ordered AS (
  SELECT *, row_number() OVER w AS n, lag(status) OVER w AS before
  FROM (SELECT DISTINCT pr_id, extract_id, extract_date_time, status FROM request_extracts)
  WINDOW w AS (PARTITION BY pr_id ORDER BY extract_date_time, extract_id)
), entered AS (SELECT * FROM ordered WHERE n = 1 OR status IS DISTINCT FROM before),
steps AS (
  SELECT pr_id, n, before, status, (epoch_us(extract_date_time) - lag(epoch_us(extract_date_time)) OVER (PARTITION BY pr_id ORDER BY n)) / 3.6e9 AS hours
  FROM entered
)
SELECT before AS from_status, status AS to_status, count(*) AS steps, count(DISTINCT pr_id) AS requests, quantile_disc(hours, 0.5) AS median_hours
FROM steps WHERE n > 1 GROUP BY ALL
