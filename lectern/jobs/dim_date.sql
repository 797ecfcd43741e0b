-- The 36-column calendar from 1500-01-01 up to, not including, 2049-12-31.
WITH days AS (
  SELECT CAST(range AS DATE) AS d FROM range(DATE '1500-01-01', DATE '2049-12-31', INTERVAL 1 DAY)
),
x AS (
  SELECT d, CAST(d - INTERVAL 1 YEAR AS DATE) AS py, CAST(d - 364 AS DATE) AS yoy FROM days
)
SELECT
  d AS date_day,
  CAST(d - 1 AS DATE) AS prior_date_day,
  CAST(d + 1 AS DATE) AS next_date_day,
  py AS prior_year_date_day,
  yoy AS prior_year_over_year_date_day,
  CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
  CAST(isodow(d) AS BIGINT) AS day_of_week_iso,
  dayname(d) AS day_of_week_name,
  strftime(d, '%a') AS day_of_week_name_short,
  CAST(day(d) AS BIGINT) AS day_of_month,
  CAST(dayofyear(d) AS BIGINT) AS day_of_year,
  CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start_date,
  CAST(d + CAST(6 - dayofweek(d) AS INTEGER) AS DATE) AS week_end_date,
  CAST(yoy - CAST(dayofweek(yoy) AS INTEGER) AS DATE) AS prior_year_week_start_date,
  CAST(yoy + CAST(6 - dayofweek(yoy) AS INTEGER) AS DATE) AS prior_year_week_end_date,
  CAST(strftime(d, '%U') AS BIGINT) AS week_of_year,
  CAST(date_trunc('week', d) AS DATE) AS iso_week_start_date,
  CAST(date_trunc('week', d) + INTERVAL 6 DAY AS DATE) AS iso_week_end_date,
  CAST(date_trunc('week', yoy) AS DATE) AS prior_year_iso_week_start_date,
  CAST(date_trunc('week', yoy) + INTERVAL 6 DAY AS DATE) AS prior_year_iso_week_end_date,
  CAST(week(d) AS BIGINT) AS iso_week_of_year,
  CAST(strftime(yoy, '%U') AS BIGINT) AS prior_year_week_of_year,
  CAST(week(yoy) AS BIGINT) AS prior_year_iso_week_of_year,
  CAST(month(d) AS BIGINT) AS month_of_year,
  monthname(d) AS month_name,
  strftime(d, '%b') AS month_name_short,
  CAST(date_trunc('month', d) AS DATE) AS month_start_date,
  last_day(d) AS month_end_date,
  CAST(date_trunc('month', py) AS DATE) AS prior_year_month_start_date,
  last_day(py) AS prior_year_month_end_date,
  CAST(quarter(d) AS BIGINT) AS quarter_of_year,
  CAST(date_trunc('quarter', d) AS DATE) AS quarter_start_date,
  last_day(CAST(date_trunc('quarter', d) + INTERVAL 2 MONTH AS DATE)) AS quarter_end_date,
  CAST(year(d) AS BIGINT) AS year_number,
  CAST(date_trunc('year', d) AS DATE) AS year_start_date,
  make_date(year(d), 12, 31) AS year_end_date
FROM x
