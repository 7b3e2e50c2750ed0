-- uses: bottleneck_heatmap
WITH RECURSIVE hot AS (
    SELECT cell_row AS r, cell_col AS c, bottleneck_pings
    FROM bottleneck_heatmap
    WHERE bottleneck_pings >= 2 AND 20 * bottleneck_pings >= total_pings
), connected AS (
    SELECT r AS cell_row, c AS cell_col, * FROM hot
    UNION
    SELECT cell_row, cell_col, hot.*
    FROM connected JOIN hot ON abs(hot.r - connected.r) <= 1 AND abs(hot.c - connected.c) <= 1
)
SELECT cell_row, cell_col, min(r) AS zone_row, first(c ORDER BY r, c) AS zone_col,
       count(*) AS zone_cells, sum(bottleneck_pings)::BIGINT AS zone_bottleneck_pings
FROM connected
GROUP BY ALL
