SELECT
    league_code,
    coalesce(right(start_year::VARCHAR, 2) || right((start_year + 1)::VARCHAR, 2), 'all') AS season_code,
    feed,
    start_year::INT AS start_year,
    'https://feed.example/' || if(feed = 'main', 'seasons/' || season_code, 'new') || '/' || league_code || '.csv'
        AS source_url
FROM (
    SELECT league_code, feed, unnest(generate_series(1993, 2025)) AS start_year FROM league_feeds WHERE feed = 'main'
    UNION ALL
    SELECT league_code, feed, NULL FROM league_feeds WHERE feed = 'extra'
)
