SELECT id, version,
       CAST(CASE
              WHEN speed_limits[1].max_speed.value IS NOT NULL THEN
                CASE WHEN speed_limits[1].max_speed.unit = 'mph'
                     THEN CAST(speed_limits[1].max_speed.value AS DOUBLE) * 1.60934
                     ELSE CAST(speed_limits[1].max_speed.value AS DOUBLE) END
              WHEN class = 'service' THEN 20.0
              WHEN class = 'residential' THEN 30.0
              ELSE 40.0
            END AS FLOAT) AS speed_kmph
FROM (SELECT DISTINCT ON (id, version) * FROM segments)
