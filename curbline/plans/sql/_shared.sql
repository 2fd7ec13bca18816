-- Definitions that the queries in this folder share.
WITH
judged AS (
    SELECT *,
        (trip_duration BETWEEN 180 AND 21600) IS NOT TRUE AS bad_duration,
        (pickup_longitude = dropoff_longitude AND NOT isnan(pickup_longitude)
            AND pickup_latitude = dropoff_latitude AND NOT isnan(pickup_latitude)
        ) IS TRUE AS stationary,
        (pickup_longitude BETWEEN -74.03 AND -73.75 AND pickup_latitude BETWEEN 40.63 AND 40.85
            AND dropoff_longitude BETWEEN -74.03 AND -73.75
            AND dropoff_latitude BETWEEN 40.63 AND 40.85
        ) IS NOT TRUE AS outside_box
    FROM trips
),
labeled AS (
    SELECT *,
        date_trunc('hour', pickup_datetime)::TIMESTAMP AS pickup_hour,
        strftime(pickup_datetime, '%-m/%-d/%Y %-H:00') AS hour_key,
        day(pickup_datetime)::INT AS day_of_month,
        hour(pickup_datetime)::INT AS hour_of_day,
        dayname(pickup_datetime) AS day_of_week,
        CASE WHEN hour_of_day <= 6 THEN 'night' WHEN hour_of_day <= 11 THEN 'morning'
            WHEN hour_of_day <= 16 THEN 'afternoon' WHEN hour_of_day <= 23 THEN 'evening'
        END AS part_of_day,
        CASE isodow(pickup_datetime) >= 6 WHEN true THEN 'weekend' WHEN false THEN 'weekday'
        END AS weekend_or_weekday,
        CASE weekend_or_weekday = 'weekday' AND hour_of_day IN (8, 9, 15, 16, 17, 18, 19)
            WHEN true THEN 'Rush Hour' WHEN false THEN 'Normal'
        END AS weekday_rush_hour,
        dayname(DATE '2016-05-31' + day_of_month) AS legacy_day_of_week,
        CASE day_of_month IN (4, 5) WHEN true THEN 'weekend' WHEN false THEN 'weekday'
        END AS legacy_weekend_or_weekday,
        CASE day_of_month NOT IN (4, 5) AND hour_of_day IN (8, 9, 15, 16, 17, 18, 19)
            WHEN true THEN 'Rush Hour' WHEN false THEN 'Normal'
        END AS legacy_weekday_rush_hour
    FROM judged
),
clean AS (
    SELECT *,
        2 * 6371 * asin(sqrt(
            sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
            + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2
        )) AS km,
        ln(km) AS log_km,
        ln(trip_duration) AS log_duration,
        floor(log_km / 0.25)::INT AS distance_bin,
        if(day_of_month < 24, 'train', 'test') AS holdout
    FROM labeled
    WHERE NOT (bad_duration OR stationary OR outside_box)
),
timed AS (SELECT * FROM clean WHERE pickup_datetime IS NOT NULL),
first_readings AS (
    SELECT obs_hour AS hour_key, source_row, temperature, pressure, precipitation,
        count(*) OVER (PARTITION BY obs_hour) AS reading_count
    FROM weather
    QUALIFY row_number() OVER (PARTITION BY obs_hour ORDER BY source_row) = 1
),
with_weather AS (SELECT * FROM clean LEFT JOIN first_readings USING (hour_key)),
feature_rows AS (
    SELECT *, log_km AS log_great_circle
    FROM with_weather
    WHERE passenger_count IS NOT NULL
        AND isfinite(temperature) AND isfinite(pressure) AND isfinite(precipitation)
),
categories AS (
    SELECT feature, label, count(*) AS trip_count,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1)::INT
            AS category_index,
        category_index < count(*) OVER (PARTITION BY feature) - 1 AS has_slot
    FROM (
        SELECT day_of_month::VARCHAR AS day_of_month, day_of_week, part_of_day, weekend_or_weekday,
            weekday_rush_hour
        FROM feature_rows
    ) UNPIVOT (label FOR feature IN (COLUMNS(*)))
    GROUP BY feature, label
),
slot_labels AS (
    SELECT map(list(feature), list(labels)) AS slots
    FROM (
        SELECT feature, list(label ORDER BY category_index) AS labels
        FROM categories WHERE has_slot GROUP BY feature
    )
),
encoded AS (
    SELECT id, holdout, trip_duration, log_great_circle,
        [passenger_count, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
            temperature, pressure, precipitation] AS numbers,
        [(l = day_of_month::VARCHAR)::DOUBLE FOR l IN slots['day_of_month']] AS monthly,
        list_concat(
            [(l = day_of_week)::DOUBLE FOR l IN slots['day_of_week']],
            [(l = part_of_day)::DOUBLE FOR l IN slots['part_of_day']],
            [(l = weekend_or_weekday)::DOUBLE FOR l IN slots['weekend_or_weekday']],
            [(l = weekday_rush_hour)::DOUBLE FOR l IN slots['weekday_rush_hour']]
        ) AS weekly
    FROM (SELECT *, (SELECT slots FROM slot_labels) AS slots FROM feature_rows)
),
layouts AS (
    SELECT layout, list({'zone': zone_no, 'x': longitude, 'y': latitude}) AS centers
    FROM zone_centers GROUP BY layout
),
zoned AS NOT MATERIALIZED (
    SELECT * EXCLUDE (centers),
        list_min([
            {'d': (pickup_longitude - c.x) ** 2 + (pickup_latitude - c.y) ** 2, 'zone': c.zone}
            FOR c IN centers
        ]).zone AS pickup_zone,
        list_min([
            {'d': (dropoff_longitude - c.x) ** 2 + (dropoff_latitude - c.y) ** 2, 'zone': c.zone}
            FOR c IN centers
        ]).zone AS dropoff_zone
    FROM (SELECT *, unnest((SELECT list(layout) FROM layouts)) AS layout FROM clean)
    JOIN layouts USING (layout)
),
region_flows AS (
    SELECT zone_a, zone_b, count(id) AS trip_count
    FROM (
        SELECT zone_no AS zone_a, unnest([c.zone FOR c IN centers IF c.zone >= zone_no]) AS zone_b
        FROM zone_centers JOIN layouts USING (layout) WHERE layout = 'k3'
    )
    LEFT JOIN (SELECT * FROM zoned WHERE layout = 'k3')
        ON least(pickup_zone, dropoff_zone) = zone_a
            AND greatest(pickup_zone, dropoff_zone) = zone_b
    GROUP BY zone_a, zone_b
),
latest_updates AS (
    SELECT * EXCLUDE (update_id, sent_at), update_id, sent_at,
        count(*) OVER (PARTITION BY id) AS update_count
    FROM trip_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT *, NULL::BIGINT AS update_id FROM trips WHERE id NOT IN (SELECT id FROM trip_updates)
    UNION ALL
    SELECT * EXCLUDE (sent_at, update_count) FROM latest_updates
),
csv_records AS (
    SELECT raw_line, [
            replace(regexp_extract(field, '^,"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^,(?:"(?:[^"]|"")*"?)?', '')
            FOR field IN regexp_extract_all(',' || raw_line, ',(?:"(?:[^"]|"")*"?)?[^,]*')
        ] AS fields,
        [nullif(trim(field, ' '), '') FOR field IN fields] AS f,
        [
            CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN f
        ] AS decimals
    FROM (SELECT raw_line FROM trip_lines UNION SELECT raw_line FROM weather_lines)
),
trip_records AS (
    SELECT file_name, raw_line, f,
        [CASE WHEN regexp_full_match(t, '[+-]?\d+') THEN try_cast(t AS BIGINT) END FOR t IN f]
            AS integers,
        [if(f[i] = 'NaN', 'NaN'::DOUBLE, decimals[i]) FOR i IN range(1, 12)] AS coordinates,
        [
            CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN try_cast(t AS TIMESTAMP) END
            FOR t IN f
        ] AS times,
        CASE WHEN len(f) <> 11 THEN 'field_count'
            WHEN f[1] IS NULL THEN 'id'
            WHEN f[2] IS NOT NULL AND integers[2] IS NULL THEN 'vendor_id'
            WHEN f[3] IS NOT NULL AND times[3] IS NULL THEN 'pickup_datetime'
            WHEN f[4] IS NOT NULL AND times[4] IS NULL THEN 'dropoff_datetime'
            WHEN f[5] IS NOT NULL AND try_cast(integers[5] AS INT) IS NULL THEN 'passenger_count'
            WHEN f[6] IS NOT NULL AND coordinates[6] IS NULL THEN 'pickup_longitude'
            WHEN f[7] IS NOT NULL AND coordinates[7] IS NULL THEN 'pickup_latitude'
            WHEN f[8] IS NOT NULL AND coordinates[8] IS NULL THEN 'dropoff_longitude'
            WHEN f[9] IS NOT NULL AND coordinates[9] IS NULL THEN 'dropoff_latitude'
            WHEN f[11] IS NOT NULL AND integers[11] IS NULL THEN 'trip_duration'
        END AS reason
    FROM trip_lines JOIN csv_records USING (raw_line)
    WHERE line_no <> 1 AND trim(raw_line, ' ') <> ''
)
