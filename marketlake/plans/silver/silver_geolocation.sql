SELECT * FROM raw_geolocation
