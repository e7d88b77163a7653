-- Blocks whose place or country ids point at no place.
WITH ids AS (
  SELECT network, 'geoname_id' AS id_column, geoname_id AS missing_id FROM city_blocks
  UNION ALL SELECT network, 'registered_country_geoname_id', registered_country_geoname_id FROM city_blocks
  UNION ALL SELECT network, 'represented_country_geoname_id', represented_country_geoname_id FROM city_blocks
)
SELECT DISTINCT network, id_column, missing_id FROM ids
WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT geoname_id FROM city_locations WHERE geoname_id IS NOT NULL)
