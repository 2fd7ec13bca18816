WITH points AS (
    SELECT layout, dropoff_zone AS zone_no, dropoff_longitude AS x, dropoff_latitude AS y
    FROM zoned WHERE layout = 'k3'
),
clusters AS (
    SELECT layout, list(cluster) AS clusters
    FROM (
        SELECT layout,
            {'zone': zone_no, 'n': count(*), 'x': favg(x), 'y': favg(y),
                'v': var_pop(x) + var_pop(y)} AS cluster
        FROM points GROUP BY layout, zone_no
    )
    GROUP BY layout
),
scores AS (
    SELECT layout, zone_no,
        [((x - c.x) ** 2 + (y - c.y) ** 2 + c.v) * c.n / nullif(c.n - 1, 0)
            FOR c IN clusters IF c.zone = zone_no][1] AS a,
        list_min([(x - c.x) ** 2 + (y - c.y) ** 2 + c.v
            FOR c IN clusters IF c.zone <> zone_no]) AS b,
        CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b)
        END AS score
    FROM points JOIN clusters USING (layout)
)
SELECT zone_no, count(*) AS trip_count, avg(score) AS zone_silhouette,
    (SELECT avg(score) FROM scores) AS silhouette
FROM scores GROUP BY zone_no
