"""End-to-end jobs: report publication, keyed loads, backfills and CSV loads."""
