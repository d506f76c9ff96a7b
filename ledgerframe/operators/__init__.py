"""Reusable DataFrame operators: relational steps, profiling, sampling, metrics, generation, UDFs."""
