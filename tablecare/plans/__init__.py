"""Multi-step plans built from the operators: the cleaning workflow, the two-source
merge, batch-by-batch upserts, and one job function per published query."""
