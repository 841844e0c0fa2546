"""Batch jobs that plan requests, load the warehouse and maintain it."""
