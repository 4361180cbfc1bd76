SELECT
    member.key AS column_name,
    count(*) AS row_count,
    count(DISTINCT league_code) AS leagues,
    count(number) AS number_rows,
    min(number) AS min_number,
    max(number) AS max_number,
    (max(length(member.value ->> '$$')) FILTER (json_type(member.value) = 'VARCHAR'))::INT AS longest_text
FROM (
    SELECT *, try_cast(member.value::VARCHAR AS DOUBLE) AS number
    FROM (
        SELECT
            league_code,
            unnest(map_entries(try_cast(try_cast(_extra_columns AS JSON) AS MAP(VARCHAR, JSON)))) AS member
        FROM raw_matches
    )
    WHERE json_type(member.value) != 'NULL'
)
GROUP BY 1
