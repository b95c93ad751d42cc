-- The grid cells of each scope: the whole city, every month, every station, the kerb level, and the
-- latest period.
-- uses: clean_events, period_events
WITH scoped AS (
    SELECT *, unnest(['city', 'kerb', 'station ' || police_station,
                      'month ' || date_trunc('month', created_datetime)::DATE]) AS scope
    FROM clean_events
    UNION ALL BY NAME
    SELECT *, 'period' AS scope FROM period_events
), cells AS (
    SELECT scope,
           round_even(latitude / size, 0)::BIGINT AS grid_row,
           round_even(longitude / size, 0)::BIGINT AS grid_col,
           favg(latitude) AS latitude,
           favg(longitude) AS longitude,
           count(*) AS violation_count,
           count(DISTINCT created_datetime::DATE) AS distinct_days,
           count(*) FILTER (junction_name = 'No Junction') / count(*) AS no_junction_share
    FROM (SELECT *, if(scope = 'kerb', 15e-5, 15e-4) AS size FROM scoped)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY scope, grid_row, grid_col) AS cell FROM cells
