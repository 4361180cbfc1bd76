SELECT date, try(make_date(year, month, day)) AS match_date
FROM (
    SELECT DISTINCT
        date,
        try_cast(date[1:2] AS INT) AS day,
        try_cast(date[4:5] AS INT) AS month,
        CASE WHEN length(date) = 10 THEN 0 WHEN date[7] >= '7' THEN 1900 ELSE 2000 END AS century,
        century + try_cast(date[7:] AS INT) AS year
    FROM raw_matches
    WHERE regexp_full_match(date, '\d{2}/\d{2}/(\d{2}|\d{4})')
)
WHERE year > 0
