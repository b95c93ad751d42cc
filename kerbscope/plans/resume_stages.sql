-- The saved tables of a run that was resumed after the second stage.
-- uses: repeat_offenders, hour_histogram, weekday_histogram, score_hotspots, plan_patrols
SELECT table_name, stage, if(stage <= 2, 1, 2) AS written_by_run, row_count
FROM (VALUES
    ('events', 1, (SELECT count(*) FROM clean_events)),
    ('cells', 2, (SELECT count(*) FROM build_features)),
    ('offenders', 2, (SELECT count(*) FROM repeat_offenders)),
    ('hour_counts', 2, (SELECT count(*) FROM hour_histogram)),
    ('weekday_counts', 2, (SELECT count(*) FROM weekday_histogram)),
    ('clustered_cells', 3, (SELECT count(*) FROM cluster_cells)),
    ('hotspots', 3, (SELECT count(*) FROM detect_hotspots)),
    ('ranked_hotspots', 4, (SELECT count(*) FROM score_hotspots)),
    ('routes', 5, (SELECT count(*) FROM plan_patrols)),
    ('stops', 5, (SELECT count(*) FROM patrol_stops))
) saved(table_name, stage, row_count)
