"""DuckDB reference queries for the jobs in `outliers`. They compute all pairwise distances, without a grid index."""

from shelfpulse.plans.forecasts_sql import PLANNED
from shelfpulse.plans.series_sql import POINTS, SETTINGS

FEATURES = """
    scaled AS (
        SELECT *, if(avg(abs(y)) OVER (PARTITION BY series_id) < 1, 100, 1) AS scale_factor,
               ds = max(ds) OVER (PARTITION BY series_id) AS is_latest
        FROM pairs),
    features AS (
        SELECT *, scale_factor * y AS y1, (scale_factor * (y - yhat)) ** 2 AS resid_pow,
               quantile_cont(resid_pow, [0.9, 0.95, 0.99]) OVER (PARTITION BY series_id) AS radii
        FROM scaled)"""

_PAIRS = f"""{POINTS}, {PLANNED},
    pairs AS (SELECT series_id, ds, y, yhat, masked FROM points JOIN planned USING (series_id, ds))"""

_DEFAULT_TRIALS = (
    "SELECT *, 95 AS eps_level, radii[2] AS eps, 10 AS min_samples FROM features"
)


def build_outlier_flag_ctes(trials_sql: str = _DEFAULT_TRIALS) -> str:
    """Build the CTEs that flag DBSCAN core points and outliers.

    `trials_sql` must select the features along with `eps_level`, `eps` and `min_samples`.
    """
    return f"""
    trials AS ({trials_sql}),
    near AS NOT MATERIALIZED (
        SELECT series_id, eps_level, min_samples, a.ds, b.ds AS other
        FROM trials a JOIN trials b USING (series_id, eps_level, min_samples)
        WHERE sqrt((a.y1 - b.y1) * (a.y1 - b.y1) + (a.resid_pow - b.resid_pow) * (a.resid_pow - b.resid_pow))
              <= a.eps * (1 + 1e-9)),
    cores AS (
        SELECT series_id, eps_level, min_samples, ds, count(*) >= min_samples AS is_core
        FROM near GROUP BY series_id, eps_level, min_samples, ds),
    near_cores AS NOT MATERIALIZED (
        FROM near SEMI JOIN (SELECT * RENAME (ds AS other) FROM cores WHERE is_core)
        USING (series_id, eps_level, min_samples, other)),
    flags AS (
        SELECT * EXCLUDE (reached), (reached IS NULL)::INT AS outlier_pred
        FROM trials JOIN cores USING (series_id, eps_level, min_samples, ds)
        LEFT JOIN (SELECT DISTINCT series_id, eps_level, min_samples, ds, true AS reached FROM near_cores)
        USING (series_id, eps_level, min_samples, ds))"""


_FLAGS = f"{_PAIRS}, {FEATURES}, {build_outlier_flag_ctes()}"

# Group core points by their earliest core neighbour first, so the transitive closure runs on a small graph.
_LABELS = f"""RECURSIVE {_FLAGS},
    hubs AS (SELECT series_id, ds, min(other) AS hub FROM near_cores GROUP BY ALL),
    reach AS (
        SELECT DISTINCT e.series_id, e.ds, h.hub AS target
        FROM near_cores e JOIN hubs h ON h.series_id = e.series_id AND h.ds = e.other),
    links AS (
        SELECT DISTINCT series_id, hub, target
        FROM reach JOIN hubs USING (series_id, ds) JOIN cores USING (series_id, ds) WHERE is_core),
    closure AS (
        SELECT series_id, hub AS root, target FROM links
        UNION
        SELECT c.series_id, c.root, l.target
        FROM closure c JOIN links l ON l.series_id = c.series_id AND l.hub = c.target),
    roots AS (SELECT series_id, ds, min(root) AS root FROM reach JOIN closure USING (series_id, target) GROUP BY ALL),
    labels AS (
        SELECT *, if(root IS NULL, 0, dense_rank() OVER (PARTITION BY series_id ORDER BY root))::INT - 1 AS cluster_db
        FROM flags LEFT JOIN roots USING (series_id, ds))"""

RESIDUAL_FEATURES = f"""
    WITH {_PAIRS}, {FEATURES}
    SELECT series_id, ds, y, yhat, scale_factor, y1, resid_pow, (y - scale_factor * yhat) ** 2 AS legacy_resid_pow,
           radii[2] AS eps
    FROM features"""

LATEST_OUTLIER = f"WITH {_FLAGS} SELECT series_id, ds, y, yhat, y1, resid_pow, outlier_pred FROM flags WHERE is_latest"

DENSITY_OUTLIERS = f"WITH {_FLAGS} SELECT series_id, ds, y1, resid_pow, is_core, outlier_pred FROM flags"

_CONFIGURED_TRIALS = """
    SELECT f.*, 95 AS eps_level, coalesce(s.eps, radii[2]) AS eps, min_samples
    FROM features f JOIN settings s USING (series_id)"""

CONFIGURED_OUTLIERS = f"""
    WITH {_PAIRS}, {SETTINGS}, {FEATURES}, {build_outlier_flag_ctes(_CONFIGURED_TRIALS)}
    SELECT series_id, ds, metric_name, y, yhat, f.eps, f.min_samples, is_latest
    FROM flags f LEFT JOIN series_settings USING (series_id) WHERE outlier_pred = 1"""

_SWEEP_TRIALS = """
    SELECT *, unnest([5, 10, 20]) AS min_samples
    FROM (SELECT * EXCLUDE (radii), unnest([90, 95, 99]) AS eps_level, unnest(radii) AS eps FROM features)"""

OUTLIER_PARAMETER_SWEEP = f"""
    WITH {_PAIRS}, {FEATURES}, {build_outlier_flag_ctes(_SWEEP_TRIALS)}
    SELECT series_id, eps_level, min_samples, eps, count(*) FILTER (is_core) AS n_core,
           count(*) FILTER (outlier_pred = 1) AS n_outliers, arg_max(outlier_pred, ds) AS latest_pred
    FROM flags GROUP BY ALL"""

OUTLIER_LABEL_AGREEMENT = f"""
    WITH {_FLAGS}
    SELECT series_id, count(*) FILTER (outlier_pred = 1 AND masked) AS hits,
           count(*) FILTER (outlier_pred = 1) - hits AS unmarked, count(*) FILTER (masked) - hits AS missed,
           hits / nullif(hits + unmarked, 0) AS flag_precision, hits / nullif(hits + missed, 0) AS flag_recall
    FROM flags GROUP BY series_id"""

OUTLIER_EPISODES = f"""
    WITH {_FLAGS},
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds)
                  - row_number() OVER (PARTITION BY series_id, outlier_pred ORDER BY ds) AS run
        FROM flags)
    SELECT series_id, min(ds) AS start_ds, max(ds) AS end_ds, count(*) AS n_points,
           first(ds ORDER BY abs(y - yhat) DESC, ds) AS peak_ds,
           first(y - yhat ORDER BY abs(y - yhat) DESC, ds) AS peak_residual, bool_or(is_latest) AS ongoing
    FROM runs WHERE outlier_pred = 1 GROUP BY series_id, run"""

FLEET_INCIDENT_DAYS = f"""
    WITH {_FLAGS}
    SELECT ds::DATE::VARCHAR AS dt, count(DISTINCT series_id) AS n_series,
           count(DISTINCT series_id) FILTER (outlier_pred = 1) AS n_flagged,
           count(DISTINCT series_id) FILTER (outlier_pred = 1 AND y > yhat) AS n_above,
           count(DISTINCT series_id) FILTER (outlier_pred = 1 AND y < yhat) AS n_below,
           n_flagged / n_series AS flagged_share
    FROM flags GROUP BY dt"""

OUTLIER_REPLAY = f"""
    WITH {_PAIRS},
    moments AS (
        SELECT series_id, ds, y, (y - yhat) ** 2 AS r, if(avg(abs(y)) OVER w < 1, 100, 1) AS f,
               f * f * quantile_cont(r, 0.95) OVER w AS eps
        FROM pairs WINDOW w AS (PARTITION BY series_id ORDER BY ds)),
    few AS (
        SELECT a.series_id, a.ds, a.f, a.eps, b.ds AS other, b.y, b.r
        FROM moments a JOIN moments b ON b.series_id = a.series_id AND b.ds <= a.ds
        WHERE a.f * sqrt((a.y - b.y) ** 2 + (a.f * (a.r - b.r)) ** 2) <= a.eps * (1 + 1e-9)
        QUALIFY count(*) OVER (PARTITION BY a.series_id, a.ds) < 10),
    densities AS (
        SELECT a.series_id, a.ds, a.other, count(*) AS density
        FROM few a JOIN moments b ON b.series_id = a.series_id AND b.ds <= a.ds
        WHERE a.f * sqrt((a.y - b.y) ** 2 + (a.f * (a.r - b.r)) ** 2) <= a.eps * (1 + 1e-9) GROUP BY ALL)
    SELECT series_id, ds, eps, coalesce(max(density) < 10, false)::INT AS outlier_pred
    FROM moments LEFT JOIN densities USING (series_id, ds) GROUP BY ALL"""

DENSITY_CLUSTERS = f"""
    WITH {_LABELS}
    SELECT series_id, ds, cluster_db, if(is_core, 'core', if(root IS NULL, 'noise', 'border')) AS point_kind
    FROM labels"""

CLUSTER_SUMMARY = f"""
    WITH {_LABELS}
    SELECT series_id, count(*) AS n_pairs, eps, count(*) FILTER (root IS NULL) AS n_outliers,
           n_outliers / n_pairs AS noise_ratio, count(DISTINCT root) AS n_clusters
    FROM labels GROUP BY series_id, eps"""

CLUSTER_SILHOUETTE = f"""
    WITH {_LABELS},
    means AS (
        SELECT series_id, p.ds, q.cluster_db, p.cluster_db = q.cluster_db AS own,
               avg(sqrt((p.y1 - q.y1) ** 2 + (p.resid_pow - q.resid_pow) ** 2)) FILTER (p.ds <> q.ds) AS distance
        FROM labels p JOIN labels q USING (series_id) GROUP BY ALL),
    scores AS (
        SELECT series_id, ds, count(*) AS n_labels, min(distance) FILTER (own) AS a, min(distance) FILTER (NOT own) AS b
        FROM means GROUP BY ALL)
    SELECT series_id, n_labels,
           if(n_labels > 1, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)), NULL) AS silhouette
    FROM scores GROUP BY series_id, n_labels"""

SORTED_STEPS_AND_ERRORS = f"""
    WITH {_PAIRS}, {FEATURES}
    SELECT series_id, coalesce(list(step ORDER BY step) FILTER (step IS NOT NULL), []) AS steps,
           coalesce(list(resid_pow ORDER BY resid_pow) FILTER (resid_pow IS NOT NULL), []) AS errors
    FROM points LEFT JOIN features USING (series_id, ds) GROUP BY series_id"""
