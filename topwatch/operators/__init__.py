"""DataFrame-to-DataFrame operators of the top-up KPI jobs."""
