"""Restartable jobs that load and maintain stored tables."""
