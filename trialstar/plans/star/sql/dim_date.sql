SELECT
    date_id,
    year(date_id)::INT AS year,
    month(date_id)::INT AS month,
    day(date_id)::INT AS day,
    quarter(date_id)::INT AS quarter,
    (isodow(date_id) % 7)::INT AS day_of_week,
    left(date_id::VARCHAR, 7) AS year_month,
    monthname(date_id) || ' ' || year(date_id) AS month_name,
    isodow(date_id) <= 5 AS is_weekday
FROM (SELECT DATE '2010-01-01' + n::INT AS date_id FROM range(DATE '2027-01-01' - DATE '2010-01-01') AS t(n))
