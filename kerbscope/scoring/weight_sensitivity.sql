-- The ranking under five other weightings.
-- uses: score_hotspots
WITH weightings(weighting, density, capacity_loss, centrality, recurrence) AS (
    VALUES ('no_density', 0, 0.20, 0.35, 0.20), ('no_capacity_loss', 0.25, 0, 0.35, 0.20),
           ('no_centrality', 0.25, 0.20, 0, 0.20), ('no_recurrence', 0.25, 0.20, 0.35, 0),
           ('density_only', 1, 0, 0, 0)
), rescored AS (
    SELECT weighting, cluster_id, point_count, rank AS default_rank,
           density * density_norm + capacity_loss * capacity_loss_norm
               + centrality * centrality_norm + recurrence * recurrence_norm AS score
    FROM score_hotspots, weightings
)
SELECT weighting, cluster_id, score,
       row_number() OVER (
           PARTITION BY weighting ORDER BY round(score, 9) DESC, point_count DESC, cluster_id
       ) AS rank,
       default_rank,
       rank - default_rank AS places_lost
FROM rescored
