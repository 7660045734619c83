"""Density-based outlier detection (DBSCAN; Ester et al., 1996) on a series' values and forecast errors."""
