-- Snapshots that a newer one of their series replaces, and the bytes only they still need.
WITH committed AS (
    SELECT *, row_number() OVER (
        PARTITION BY collection, kind ORDER BY committed_at DESC, snapshot_id DESC) - 1 AS age_rank
    FROM store_snapshots
    WHERE committed_at IS NOT NULL
), entries AS (
    SELECT snapshot_id, collection, kind, age_rank, unnest(files) AS file FROM committed
), sizes AS (
    SELECT snapshot_id, collection, kind, age_rank, file.path AS path,
           max(coalesce(file.size_bytes, 0)) AS size_bytes
    FROM entries
    WHERE file.path IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT s.snapshot_id, sum(s.size_bytes) AS total_bytes,
           sum(CASE WHEN NOT EXISTS (
               SELECT 1 FROM sizes n
               WHERE n.collection = s.collection AND n.kind = s.kind
                 AND n.path = s.path AND n.age_rank < s.age_rank) THEN s.size_bytes ELSE 0 END) AS freed_bytes
    FROM sizes s
    GROUP BY s.snapshot_id
)
SELECT c.snapshot_id, c.collection, c.kind, c.committed_at, c.age_rank,
       CAST(coalesce(t.total_bytes, 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(t.freed_bytes, 0) AS BIGINT) AS freed_bytes
FROM committed c LEFT JOIN totals t USING (snapshot_id)
WHERE c.age_rank > 0
