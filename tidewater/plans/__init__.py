"""Plans: staging and mart models, loaders, the daily job, replays and reports."""
