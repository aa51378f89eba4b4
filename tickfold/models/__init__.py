"""Statistical models fitted on the cluster."""
