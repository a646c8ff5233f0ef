"""Persistence of job output tables and models, and recovery after a restart."""
