, flags AS (
    SELECT team_id, athlete_id, date_id,
           CASE WHEN hi_i = 0 AND lo_i = 0 THEN 0 WHEN hi_i > lo_i THEN 1 ELSE -1 END AS intensity_flag,
           CASE WHEN hi_d = 0 AND lo_d = 0 THEN 0 WHEN hi_d > lo_d THEN 1 ELSE -1 END AS density_flag,
           CASE WHEN hi_v = 0 AND lo_v = 0 THEN 0 WHEN hi_v > lo_v THEN 1 ELSE -1 END AS volume_flag
    FROM (
        SELECT team_id, athlete_id, date_id,
            (acceleration_load_average > 1.3)::INT + (gen2_acceleration_band2plus_total_distance > 1.3)::INT + (gen2_acceleration_band7plus_total_distance > 1.3)::INT
              + (hsd_yds_pct > 1.3)::INT + (hsd_yds_70pct_lt > 1.3)::INT + (velocity2_band8_total_distance > 1.3)::INT AS hi_i,
            (acceleration_load_average < 0.8)::INT + (gen2_acceleration_band2plus_total_distance < 0.8)::INT + (gen2_acceleration_band7plus_total_distance < 0.8)::INT
              + (hsd_yds_pct < 0.8)::INT + (hsd_yds_70pct_lt < 0.8)::INT + (velocity2_band8_total_distance < 0.8)::INT AS lo_i,
            (accel_load_density_index > 1.3)::INT + (meterage_per_minute > 1.3)::INT + (player_load_per_minute > 1.3)::INT AS hi_d,
            (accel_load_density_index < 0.8)::INT + (meterage_per_minute < 0.8)::INT + (player_load_per_minute < 0.8)::INT AS lo_d,
            (average_distance_session > 1.3)::INT + (total_player_load > 1.3)::INT AS hi_v,
            (average_distance_session < 0.8)::INT + (total_player_load < 0.8)::INT AS lo_v
        FROM (SELECT team_id, athlete_id, date_id,
                     coalesce(acceleration_load_average, 1) AS acceleration_load_average,
                     coalesce(gen2_acceleration_band2plus_total_distance, 1) AS gen2_acceleration_band2plus_total_distance,
                     coalesce(gen2_acceleration_band7plus_total_distance, 1) AS gen2_acceleration_band7plus_total_distance,
                     coalesce(hsd_yds_pct, 1) AS hsd_yds_pct, coalesce(hsd_yds_70pct_lt, 1) AS hsd_yds_70pct_lt,
                     coalesce(velocity2_band8_total_distance, 1) AS velocity2_band8_total_distance,
                     coalesce(accel_load_density_index, 1) AS accel_load_density_index,
                     coalesce(meterage_per_minute, 1) AS meterage_per_minute,
                     coalesce(player_load_per_minute, 1) AS player_load_per_minute,
                     coalesce(average_distance_session, 1) AS average_distance_session,
                     coalesce(total_player_load, 1) AS total_player_load
              FROM heaviest)
    )
)
SELECT team_id, athlete_id, CAST(date_trunc('month', date_id) AS DATE) AS month, count(*) AS days,
       count(*) FILTER (WHERE volume_flag = 1) AS volume_high, count(*) FILTER (WHERE volume_flag = -1) AS volume_low,
       count(*) FILTER (WHERE intensity_flag = 1) AS intensity_high, count(*) FILTER (WHERE intensity_flag = -1) AS intensity_low,
       count(*) FILTER (WHERE density_flag = 1) AS density_high, count(*) FILTER (WHERE density_flag = -1) AS density_low
FROM flags GROUP BY ALL
