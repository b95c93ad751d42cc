-- The Getis-Ord statistic of every cell in every week with events.
-- uses: placed_events
WITH counts AS (
    SELECT grid_row, grid_col, date_trunc('week', event_date)::DATE AS week_start, count(*) AS events
    FROM placed_events GROUP BY ALL
), bins AS (
    SELECT grid_row, grid_col, week_start, coalesce(events, 0) AS events
    FROM (SELECT DISTINCT grid_row, grid_col FROM counts)
    JOIN (SELECT DISTINCT week_start FROM counts) ON week_start IS NOT NULL
    LEFT JOIN counts USING (grid_row, grid_col, week_start)
), sums AS (
    SELECT a.grid_row, a.grid_col, a.week_start, a.events AS violation_events,
           count(*)::INTEGER AS neighbour_bins, sum(b.events)::BIGINT AS neighbour_events
    FROM (
        SELECT *, grid_row + north AS near_row, grid_col + east AS near_col,
               week_start + 7 * later::INTEGER AS near_week
        FROM bins, range(-1, 2) n(north), range(-1, 2) e(east), range(-1, 2) l(later)
    ) a
    JOIN bins b ON b.grid_row = near_row AND b.grid_col = near_col AND b.week_start = near_week
    GROUP BY ALL
)
SELECT sums.*,
       (neighbour_events - m * neighbour_bins)
           / nullif(s * sqrt(neighbour_bins * (n - neighbour_bins) / nullif(n - 1, 0)), 0) AS z_score,
       coalesce(z_score > 1.96, false) AS is_hot
FROM sums, (SELECT count(*) AS n, avg(events) AS m, stddev_pop(events) AS s FROM bins)
