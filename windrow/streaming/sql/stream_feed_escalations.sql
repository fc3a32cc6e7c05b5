WITH events AS (
    SELECT source, coalesce(feed, '') AS name, ts, success, to_minutes(minutes) AS expected
    FROM ingest_events
    JOIN (VALUES ('gfs', 360), ('hrrr', 60), ('goes', 5), ('nexrad', 5), ('asos', 60)) AS i(source, minutes) USING (source)
), starts AS (
    SELECT DISTINCT source, name, expected, ts AS since
    FROM events
    QUALIFY success OR ts = min(ts) OVER (PARTITION BY source, name)
), waits AS (
    SELECT *, lead(since) OVER (PARTITION BY source, name ORDER BY since) AS ended,
        coalesce(ended, (SELECT max(ts) FROM ingest_events)) AS until
    FROM starts
)
SELECT source, name AS feed, since + 2 * expected AS changed_at, 'warning' AS state, since AS waiting_since
FROM waits WHERE until > since + 2 * expected
UNION ALL
SELECT source, name, since + 4 * expected, 'critical', since FROM waits WHERE until > since + 4 * expected
UNION ALL
SELECT source, name, ended, 'recovered', since FROM waits WHERE ended > since + 2 * expected
