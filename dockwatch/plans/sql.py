"""Reference SQL (DuckDB dialect) for the queries that read only the input tables.

Each statement runs over the input tables registered as views under their
own names and states what the corresponding DataFrame query returns; the
test suite compares the two.
"""

UNEXPECTED_FEEDS = """
SELECT feed_name, count(*) AS chunks, min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM feed_documents
WHERE feed_name NOT IN (SELECT feed_name FROM networks)
GROUP BY feed_name
"""

ORPHAN_READINGS = """
SELECT r.*
FROM reading_days r
WHERE NOT EXISTS (
    SELECT 1 FROM station_days s WHERE s.id = r.station_id AND s.created_date = r.created_date)
"""

LATEST_STATION_SNAPSHOT = """
SELECT * FROM station_days
WHERE created_date = (SELECT max(created_date) FROM station_days)
"""

HISTORY_HIGH_WATER_MARKS = """
SELECT table_name, newest_date,
       CAST(coalesce(rows_at_newest, 0) AS BIGINT) AS rows_at_newest,
       coalesce(newest_date, DATE '1900-01-01') AS effective_mark
FROM (
    SELECT 'station_days' AS table_name, max(created_date) AS newest_date,
           count(*) FILTER (WHERE created_date = (SELECT max(created_date) FROM station_days)) AS rows_at_newest
    FROM station_days
    UNION ALL
    SELECT 'reading_days', max(created_date),
           count(*) FILTER (WHERE created_date = (SELECT max(created_date) FROM reading_days))
    FROM reading_days
    UNION ALL
    SELECT 'commune_days', max(created_date),
           count(*) FILTER (WHERE created_date = (SELECT max(created_date) FROM commune_days))
    FROM commune_days
)
"""

PRIMARY_KEY_SUMMARY = """
WITH s AS (
    SELECT count(*) AS n FROM station_days
    WHERE id IS NOT NULL AND created_date IS NOT NULL GROUP BY id, created_date HAVING count(*) > 1
), r AS (
    SELECT count(*) AS n FROM reading_days
    WHERE station_id IS NOT NULL AND created_date IS NOT NULL GROUP BY station_id, created_date
    HAVING count(*) > 1
), c AS (
    SELECT count(*) AS n FROM commune_days
    WHERE id IS NOT NULL AND created_date IS NOT NULL GROUP BY id, created_date HAVING count(*) > 1
), summary AS (
    SELECT 'station_days' AS table_name,
           (SELECT count(*) FROM s) AS duplicate_keys,
           (SELECT coalesce(sum(n - 1), 0) FROM s) AS excess_rows,
           (SELECT count(*) FROM station_days
            WHERE id IS NULL OR code IS NULL OR created_date IS NULL) AS null_required_rows
    UNION ALL
    SELECT 'reading_days', (SELECT count(*) FROM r), (SELECT coalesce(sum(n - 1), 0) FROM r),
           (SELECT count(*) FROM reading_days WHERE station_id IS NULL OR created_date IS NULL)
    UNION ALL
    SELECT 'commune_days', (SELECT count(*) FROM c), (SELECT coalesce(sum(n - 1), 0) FROM c),
           (SELECT count(*) FROM commune_days WHERE id IS NULL OR created_date IS NULL)
)
SELECT table_name, CAST(duplicate_keys AS BIGINT) AS duplicate_keys,
       CAST(excess_rows AS BIGINT) AS excess_rows,
       CAST(null_required_rows AS BIGINT) AS null_required_rows,
       duplicate_keys = 0 AND excess_rows = 0 AND null_required_rows = 0 AS passes
FROM summary
"""

LAND_STATION_FEEDS = """
WITH chunks AS (
    SELECT * FROM feed_documents WHERE feed_name IN (SELECT feed_name FROM networks)
), fetches AS (
    SELECT feed_name, load_date, fetched_at,
           bool_or(http_status <> 200 OR body IS NULL OR trim(body, ' \t\n\r') = '') AS failed
    FROM chunks GROUP BY feed_name, load_date, fetched_at
), latest AS (
    SELECT * FROM fetches
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY feed_name, load_date)
), kept AS (
    SELECT c.feed_name AS nom, c.load_date AS date, c.doc_id, c.body AS data
    FROM chunks c JOIN latest l USING (feed_name, load_date, fetched_at)
    WHERE NOT l.failed AND json_valid(c.body) AND ltrim(c.body, ' \t\n\r') LIKE '[%'
), failed AS (
    SELECT feed_name AS nom, load_date AS date, CAST(NULL AS BIGINT) AS doc_id, '[]' AS data
    FROM latest WHERE failed
), missing AS (
    SELECT n.feed_name AS nom, d.load_date AS date, CAST(NULL AS BIGINT) AS doc_id, '[]' AS data
    FROM (SELECT DISTINCT feed_name FROM networks) n
    JOIN (SELECT DISTINCT load_date FROM chunks) d ON TRUE
    WHERE NOT EXISTS (SELECT 1 FROM chunks c WHERE c.feed_name = n.feed_name AND c.load_date = d.load_date)
)
SELECT * FROM kept UNION ALL SELECT * FROM failed UNION ALL SELECT * FROM missing
"""
