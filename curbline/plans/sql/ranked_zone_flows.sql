SELECT zone_a, zone_b, if(zone_a = zone_b, 'intra', 'inter') AS kind, trip_count,
    row_number() OVER (PARTITION BY kind ORDER BY trip_count DESC, zone_a, zone_b)::INT AS flow_rank
FROM region_flows
