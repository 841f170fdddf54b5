SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal_position,
       replace(lower(data_type), 'varchar', 'string') AS data_type
FROM information_schema.columns
WHERE table_name IN ('raw_customers', 'raw_reviews', 'raw_geolocation')
