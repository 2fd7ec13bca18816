SELECT id, vendor_id, pickup_zone, dropoff_zone FROM zoned WHERE layout = 'k3'
