-- Each keyed block with its place(s); blocks without a place kept.
WITH blocks AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks)
SELECT b.network, b.network_id, b.geoname_id, b.registered_country_geoname_id, b.represented_country_geoname_id,
       b.is_anonymous_proxy, b.is_satellite_provider, b.postal_code, b.latitude, b.longitude, b.accuracy_radius,
       l.locale_code, l.continent_code, l.continent_name, l.country_iso_code, l.country_name,
       l.subdivision_1_iso_code, l.subdivision_1_name, l.subdivision_2_iso_code, l.subdivision_2_name,
       l.city_name, l.metro_code, l.time_zone, l.is_in_european_union
FROM blocks b LEFT JOIN city_locations l ON b.geoname_id = l.geoname_id
