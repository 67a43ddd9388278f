"""End-to-end jobs: each takes a session and the folder of raw extracts and returns a DataFrame."""
