"""End-to-end jobs that generate the six standard text reports from raw text files."""
