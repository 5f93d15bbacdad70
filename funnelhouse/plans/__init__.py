"""The warehouse and the jobs that maintain it: backfills, daily loads, dashboard views and the daily run."""
