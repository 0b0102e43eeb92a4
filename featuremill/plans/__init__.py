"""Feature jobs: the banking views, backfills, retrieval, serving, checks and reports."""
