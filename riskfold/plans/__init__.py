"""End-to-end jobs that take paths or a configuration and write their results to folders."""
