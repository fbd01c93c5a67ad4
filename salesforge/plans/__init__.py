"""Multi-step plans: loading the star schema, building the layers, the
daily refresh and the resumable backfills."""
