-- Flows joined with both endpoints on uid and load day.
WITH flows AS (
  SELECT p.*, o.host AS originate_host, o.port AS originate_port, o.bytes AS originate_bytes,
         o.local AS originate_local, o.packets AS originate_packets, o.ip_bytes AS originate_ip_bytes,
         r.host AS response_host, r.port AS response_port, r.bytes AS response_bytes,
         r.local AS response_local, r.packets AS response_packets, r.ip_bytes AS response_ip_bytes
  FROM packets p
  JOIN originate_packets o ON o.uid = p.uid AND o.insert_date = p.insert_date
  JOIN response_packets r ON r.uid = p.uid AND r.insert_date = p.insert_date
)
SELECT * FROM flows
