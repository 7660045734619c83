"""DuckDB reference queries for the `history` run log and revisions."""

# Input tables: `runs` holds all run numbers. `deliveries` holds the loads, each with the run that ingests it (`run`)
# and the run, if any, that detects its removal (`gone`).
HISTORY_LOG = """
    WITH histories AS (
        SELECT r.run, series_id, ds, y FROM runs r JOIN deliveries d ON d.run <= r.run
        WHERE isfinite(y) AND (gone IS NULL OR r.run < gone)
        QUALIFY row_number() OVER (PARTITION BY r.run, series_id, ds ORDER BY loaded_at DESC, y DESC) = 1),
    earlier AS (SELECT run + 1 AS run, series_id, ds, y AS y_before FROM histories),
    stored AS (
        SELECT run, series_id, count(*) FILTER (y_before IS NULL) AS n_inserted,
               count(*) FILTER (y <> y_before) AS n_updated, count(*) FILTER (y IS NULL) AS n_removed,
               count(y) AS n_points, max(ds) FILTER (y IS NOT NULL) AS newest, arg_max(y, ds) AS newest_y
        FROM histories FULL JOIN earlier USING (run, series_id, ds) GROUP BY ALL),
    delivered AS (
        SELECT r.run, series_id, count(*) FILTER (d.run = r.run) AS n_read
        FROM runs r JOIN deliveries d ON d.run <= r.run GROUP BY ALL)
    SELECT run::INT AS run, series_id, n_read, coalesce(n_inserted, 0) AS n_inserted,
           coalesce(n_updated, 0) AS n_updated, coalesce(n_removed, 0) AS n_removed,
           coalesce(n_points, 0) AS n_points, newest AS ds, newest_y AS y
    FROM delivered LEFT JOIN stored USING (run, series_id)"""

# Compares the history snapshots of consecutive runs, using the same `deliveries` and `runs` tables.
HISTORY_REVISIONS = """
    WITH states AS (
        SELECT runs.run, series_id, ds, first(y ORDER BY loaded_at DESC, y DESC) AS y
        FROM runs JOIN deliveries ON deliveries.run <= runs.run AND (gone IS NULL OR runs.run < gone)
        WHERE isfinite(y) GROUP BY ALL)
    SELECT (earlier.run + 1)::INT AS run, earlier.series_id, earlier.ds, earlier.y AS y_before, later.y
    FROM states earlier LEFT JOIN states later
        ON later.run = earlier.run + 1 AND later.series_id = earlier.series_id AND later.ds = earlier.ds
    WHERE earlier.run < (SELECT max(run) FROM runs) AND later.y IS DISTINCT FROM earlier.y"""
