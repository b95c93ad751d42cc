-- The headline figures.
-- uses: dataset_profile, response_profile, feature_summary, coverage_gain
SELECT parking_violation_events, greatest(closed_pct, action_taken_pct) AS closure_action_rate_pct,
       validation_lag_median_hours, chronic_offenders_5_plus, daytime_share_pct,
       overnight_share_pct, evening_share_pct, units, top_k, coverage_improvement_pct
FROM dataset_profile, response_profile, feature_summary, coverage_gain
