-- Figures from each of the five stages.
-- uses: dataset_profile, feature_summary, clustering_summary
-- uses: scoring_summary, coverage_gain, plan_patrols
SELECT raw_records, parking_violation_events, outlier_events_dropped, location_feature_rows,
       repeat_offender_rows, chronic_offenders_5_plus, noise_grid_cells, hotspot_count,
       graph_edges, top_cluster_id, top_impact_score, optimized_coverage_score,
       coverage_improvement_pct, (SELECT sum(distance_km) FROM plan_patrols) AS route_distance_km
FROM dataset_profile, feature_summary, clustering_summary, scoring_summary, coverage_gain
