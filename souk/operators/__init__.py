"""DataFrame-to-DataFrame jobs: analytics, points, checks, change capture and ingest."""
