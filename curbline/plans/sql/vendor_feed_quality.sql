WITH ids AS (
    SELECT vendor_id, count(*) AS versions
    FROM (SELECT DISTINCT * FROM trips) GROUP BY vendor_id, id
)
SELECT vendor_id, count(*) AS row_count,
    (count(*) - (SELECT sum(versions) FROM ids WHERE ids.vendor_id IS NOT DISTINCT FROM t.vendor_id)
    )::BIGINT AS resent_rows,
    (SELECT count(*) FROM ids WHERE ids.vendor_id IS NOT DISTINCT FROM t.vendor_id AND versions > 1
    ) AS conflicting_ids,
    count(*) FILTER (
        vendor_id IS NULL OR pickup_datetime IS NULL OR dropoff_datetime IS NULL
        OR passenger_count IS NULL OR store_and_fwd_flag IS NULL OR trip_duration IS NULL
        OR isnan(pickup_longitude) IS NOT FALSE OR isnan(pickup_latitude) IS NOT FALSE
        OR isnan(dropoff_longitude) IS NOT FALSE OR isnan(dropoff_latitude) IS NOT FALSE
    ) AS incomplete_rows,
    count(*) FILTER (
        epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) <> trip_duration::HUGEINT * 1000000
    ) AS clock_mismatches,
    count(*) FILTER (passenger_count <= 0) AS empty_rides
FROM trips AS t GROUP BY vendor_id
