"""Jobs and reports: training, scoring, and per-table reports over the listing tables."""
