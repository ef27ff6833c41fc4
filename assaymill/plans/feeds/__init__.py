"""Batch jobs over the registration and result feeds, where a sample may have many messages."""
