SELECT
    league_code, bookmaker,
    count(*) AS quotes,
    count(*) FILTER ([h < least(d, a), d < least(h, a), a < least(h, d)][outcome]) AS favourite_wins,
    avg(-ln(chances[outcome])) AS log_loss,
    avg(list_dot_product(chances, chances) - 2 * chances[outcome] + 1) AS brier_score
FROM (
    SELECT *, list_position(['H', 'D', 'A'], ftr) AS outcome, [1 / odds / booksum FOR odds IN [h, d, a]] AS chances
    FROM $quotes
    WHERE ftr IN ('H', 'D', 'A')
)
GROUP BY ALL
