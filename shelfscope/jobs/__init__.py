"""End-to-end jobs. Each takes input paths and an output directory and returns the saved result."""
