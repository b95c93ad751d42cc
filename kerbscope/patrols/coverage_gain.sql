-- The gain of the 30 top-scored hotspots over the 30 busiest.
-- uses: coverage_curve
SELECT 30 AS top_k, 3 AS units, optimized_coverage_score, density_coverage_score,
       if(shared_hotspots = c.top_k, 0e0, coalesce(100 * (coverage_ratio - 1), 0e0))
           AS coverage_improvement_pct
FROM coverage_curve c
WHERE c.top_k = (SELECT least(count(*), 30) FROM coverage_curve)
