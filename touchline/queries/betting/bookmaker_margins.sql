SELECT
    league_code, season_code, bookmaker,
    count(*) AS quotes,
    avg(booksum) AS avg_booksum, median(booksum) AS median_booksum,
    min(booksum) AS min_booksum, max(booksum) AS max_booksum
FROM $quotes
GROUP BY ALL
