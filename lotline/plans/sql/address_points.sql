SELECT * EXCLUDE (geometry), geometry.x, geometry.y FROM addrs WHERE isfinite(geometry.x) AND isfinite(geometry.y)
