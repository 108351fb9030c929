"""Plans: the batch job, reports, and ready-to-run queries over a folder of tables."""
