"""Plans: the models, checks, ingest steps and reports, as DataFrame functions."""
