SELECT *, format('{}-{} : {}', zone_a, zone_b, trip_count) AS report_line FROM region_flows
