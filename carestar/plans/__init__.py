"""The star model, loads, KPI views, reports, dashboard datasets, checks and the refresh."""
