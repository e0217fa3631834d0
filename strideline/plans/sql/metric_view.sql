SELECT h.team_id, h.athlete_id, h.date_id, h.athlete_name, h.tag, accel_load_density_index, acceleration_load_average,
       gen2_acceleration_band2plus_average_effort_count, gen2_acceleration_band7plus_average_effort_count,
       gen2_velocity2_band8_total_effort_count, total_distance_y_5mph_lt
FROM heaviest h JOIN (SELECT team_id, max(date_id) AS latest FROM heaviest GROUP BY team_id) l USING (team_id)
WHERE h.date_id > l.latest - 7
