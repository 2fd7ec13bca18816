WITH located AS (
    SELECT *, if(isfinite(longitude) AND isfinite(latitude), list_min([
            {'d': (longitude - c.x) ** 2 + (latitude - c.y) ** 2, 'center': c} FOR c IN centers
        ]).center, NULL) AS center
    FROM (SELECT *, (SELECT centers FROM layouts WHERE layout = 'k3') AS centers FROM landmarks)
)
SELECT landmark_id, landmark_name, center.zone AS zone_no,
    CASE WHEN center IS NOT NULL THEN 2 * 6371 * asin(sqrt(
        sin(radians(center.y - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(center.y))
            * sin(radians(center.x - longitude) / 2) ** 2
    )) END AS center_km
FROM located
