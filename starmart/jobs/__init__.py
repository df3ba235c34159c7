"""End-to-end jobs: the daily ELT run and the daily history snapshot."""
