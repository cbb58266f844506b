-- uses: named_entities
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY ingest_seq) AS size FROM named_entities
), candidates AS (
    SELECT a.id, b.id AS related_id, b.ingest_seq, count(*)::INT AS n_shared,
        count(*) / (min(a.size) + min(b.size) - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (term, label)
    WHERE b.published_ts < a.published_ts AND b.published_ts >= a.published_ts - INTERVAL 72 HOUR
    GROUP BY a.id, b.id, b.ingest_seq HAVING count(*) >= 2
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, ingest_seq))::INT AS rank_no, related_id,
    n_shared, jaccard
FROM candidates QUALIFY rank_no <= 3
