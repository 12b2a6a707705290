"""DataFrame operators: staging, star-schema maintenance, checks and reports."""
