-- Per owner name: distinct AS numbers, distinct blocks and IPv4 addresses.
WITH rows AS (SELECT DISTINCT network, autonomous_system_number, autonomous_system_organization FROM asn
              WHERE autonomous_system_organization IS NOT NULL),
nets AS (SELECT DISTINCT autonomous_system_organization, network FROM rows)
SELECT n.autonomous_system_organization, r.as_numbers, count(*) AS blocks,
       CAST(sum(CAST(pow(2, 32 - CAST(split_part(network, '/', 2) AS INTEGER)) AS BIGINT)) AS BIGINT) AS addresses
FROM nets n JOIN (SELECT autonomous_system_organization, count(DISTINCT autonomous_system_number) AS as_numbers
                  FROM rows GROUP BY 1) r USING (autonomous_system_organization)
GROUP BY n.autonomous_system_organization, r.as_numbers
