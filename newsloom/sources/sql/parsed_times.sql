-- The UTC instant of every valid time text in the inputs.
-- uses: feed_items, landed_records
WITH texts AS (
    SELECT published_at AS text FROM feed_articles
    UNION SELECT updated_at FROM feed_articles
    UNION SELECT published_at FROM feed_items
    UNION SELECT published_at FROM landed_records
), parts AS (
    SELECT text, unnest(regexp_extract(
        trim(text, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['ymd', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zone_hh', 'zone_mm']))
    FROM texts
), numbers AS (
    SELECT text, try_cast(ymd AS DATE) AS day,
        ('0' || hh)::BIGINT * 3600 + ('0' || mm)::BIGINT * 60 + ('0' || ss)::BIGINT AS seconds,
        rpad(fraction, 6, '0')::BIGINT AS micros,
        if(sign = '-', -1, 1) * (('0' || zone_hh)::BIGINT * 3600 + ('0' || zone_mm)::BIGINT * 60) AS zone
    FROM parts WHERE ymd >= '0001'
)
SELECT text, day::TIMESTAMP + to_microseconds((seconds - zone) * 1000000 + micros) AS instant
FROM numbers WHERE abs(zone) <= 18 * 3600
