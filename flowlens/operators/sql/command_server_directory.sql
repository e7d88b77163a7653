-- Servers of flows labelled as command and control, with everything known about them.
WITH flows AS (
  SELECT p.uid, p.insert_date, p.response_network_id, o.host AS caller, r.host AS response_host, r.port,
         CASE WHEN regexp_full_match(p.timestamp, '[+-]?[0-9]+') THEN TRY_CAST(p.timestamp AS BIGINT) END AS s
  FROM packets p JOIN originate_packets o USING (uid, insert_date) JOIN response_packets r USING (uid, insert_date)
  WHERE starts_with(p.detailed_label, 'C&C')
),
places AS (
  SELECT DISTINCT response_host, country_iso_code FROM flows JOIN city_blocks b ON response_network_id = CASE WHEN len(string_split(split_part(b.network, '/', 1), '.')) = 4 AND string_split(split_part(b.network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(b.network, '/', 1), '.')[1:3], '.') END
  JOIN city_locations l ON l.geoname_id = b.geoname_id WHERE country_iso_code IS NOT NULL
),
owners AS (
  SELECT DISTINCT response_host, autonomous_system_organization AS owner FROM flows JOIN asn a ON response_network_id = CASE WHEN len(string_split(split_part(a.network, '/', 1), '.')) = 4 AND string_split(split_part(a.network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(a.network, '/', 1), '.')[1:3], '.') END
  WHERE autonomous_system_organization IS NOT NULL
)
SELECT response_host, count(DISTINCT (uid, insert_date)) AS flows, count(DISTINCT caller) AS originators,
       coalesce(list_sort(list(DISTINCT port) FILTER (port IS NOT NULL)), []) AS ports,
       make_timestamp(min(s) * 1000000) AS first_seen, make_timestamp(max(s) * 1000000) AS last_seen,
       coalesce((SELECT list_sort(list(country_iso_code)) FROM places q WHERE q.response_host = f.response_host), []) AS countries,
       coalesce((SELECT list_sort(list(owner)) FROM owners q WHERE q.response_host = f.response_host), []) AS owners
FROM flows f GROUP BY response_host
