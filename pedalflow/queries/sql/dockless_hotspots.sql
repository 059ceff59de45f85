-- The dense cells of dockless arrivals, each with the smallest cell that touching cells lead to.
WITH RECURSIVE dense AS (
    SELECT
        floor(round(end_lat * 1e6) / 2000)::BIGINT AS cell_y,
        floor(round(end_lng * 1e6) / 2000)::BIGINT AS cell_x,
        count(*) AS trips
    FROM $clean_trips
    WHERE coalesce(end_station_id, '') = '' AND end_lat BETWEEN 41.6 AND 42.1 AND end_lng BETWEEN -88.0 AND -87.4
    GROUP BY cell_y, cell_x
    QUALIFY trips >= 2 AND trips * 1000 >= sum(trips) OVER ()
), reached (cell_y, cell_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM dense
    UNION
    SELECT reached.cell_y, reached.cell_x, dense.cell_y, dense.cell_x
    FROM reached JOIN dense ON abs(dense.cell_y - y) <= 1 AND abs(dense.cell_x - x) <= 1
)
SELECT
    cell_y, cell_x, trips, smallest[1] AS hotspot_y, smallest[2] AS hotspot_x,
    count(*) OVER (PARTITION BY smallest) AS hotspot_cells,
    sum(trips) OVER (PARTITION BY smallest)::BIGINT AS hotspot_trips
FROM dense JOIN (SELECT cell_y, cell_x, min([y, x]) AS smallest FROM reached GROUP BY ALL) USING (cell_y, cell_x)
