SELECT conn_id, side, in_sample FROM portable_sides
