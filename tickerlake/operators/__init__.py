"""DataFrame -> DataFrame steps of the loading and reporting jobs."""
