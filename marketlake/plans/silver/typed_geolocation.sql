SELECT * FROM readable_locations
