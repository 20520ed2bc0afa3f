"""Batch jobs that read and validate their input, then publish the output to storage."""
