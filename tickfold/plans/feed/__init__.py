"""Envelope construction, message parsing and profiling for the multiplexed feed."""
