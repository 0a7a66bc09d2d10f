"""Jobs that read tables, compose operators and write results."""
