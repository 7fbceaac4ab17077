"""End-to-end jobs that read inputs, write tables and can be rerun after an interruption."""
