"""DataFrame operators: staging, marts, analytics, checks, scoring, rollups, records."""
