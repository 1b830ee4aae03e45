SELECT id, version,
       CAST(floor(CAST(bbox.xmin AS DOUBLE) / 0.01) AS INTEGER) AS cell_x,
       CAST(floor(CAST(bbox.ymin AS DOUBLE) / 0.01) AS INTEGER) AS cell_y
FROM segments
