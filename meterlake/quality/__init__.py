"""Data quality checks for landed responses, stored files, layers, scheduled runs and sensors."""
