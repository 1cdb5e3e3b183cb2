"""Batch jobs that load and maintain the bronze, silver and gold layers."""
