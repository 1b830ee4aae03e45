WITH latest AS (
  SELECT s.id, s.connectors FROM segments s
  JOIN (SELECT id, max(version) AS v FROM segments GROUP BY id) m
    ON m.id = s.id AND m.v = s.version
),
named AS (
  SELECT DISTINCT id, unnest(connectors).connector_id AS connector_id FROM latest
),
counts AS (
  SELECT connector_id, count(DISTINCT id) AS segment_count
  FROM named WHERE connector_id IS NOT NULL GROUP BY connector_id
),
known AS (SELECT DISTINCT id AS connector_id FROM connectors),
ever AS (SELECT DISTINCT unnest(connectors).connector_id AS connector_id FROM segments)
SELECT c.connector_id, 'missing' AS status, c.segment_count
FROM counts c WHERE c.connector_id NOT IN (SELECT connector_id FROM known)
UNION ALL
SELECT k.connector_id, 'unused', 0
FROM known k
WHERE NOT EXISTS (SELECT 1 FROM ever e WHERE e.connector_id = k.connector_id)
