SELECT
    source_url,
    regexp_replace(date, '\d', '9', 'g') AS shape,
    count(*) AS matches,
    count(*) FILTER (year(probable_date) >= 1000) AS repairable,
    min(date) AS example
FROM (
    SELECT
        source_url, date,
        regexp_extract(date, '^\s*(\d+)[-./](\d\d?)[-./](\d+)\s*$$', ['a', 'b', 'c']) AS parts,
        CASE
            WHEN length(parts['a']) = 4 AND length(parts['c']) <= 2
                THEN try(make_date(parts['a']::INT, parts['b']::INT, parts['c']::INT))
            WHEN length(parts['a']) <= 2 AND length(parts['c']) = 4
                THEN try(make_date(parts['c']::INT, parts['b']::INT, parts['a']::INT))
            WHEN length(parts['a']) <= 2 AND length(parts['c']) = 2
                THEN try(make_date(1970 + (parts['c']::INT + 30) % 100, parts['b']::INT, parts['a']::INT))
        END AS probable_date
    FROM $latest_rows LEFT JOIN $parsed_dates USING (date)
    WHERE date IS NOT NULL AND match_date IS NULL
)
GROUP BY ALL
