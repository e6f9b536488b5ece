"""End-to-end jobs: each takes a session and the input tables and returns the result DataFrame."""
