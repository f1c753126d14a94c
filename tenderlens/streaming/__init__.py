"""Incremental jobs: new source rows stream in, results follow every update."""
