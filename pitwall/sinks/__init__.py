"""Sinks: table replacement that keeps the old table on failure, and write audits."""
