"""DataFrame -> DataFrame operators of the filter job, the score job and the dashboard."""
