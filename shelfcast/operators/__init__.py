"""DataFrame-to-DataFrame steps that the jobs are built from."""
