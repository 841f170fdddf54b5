"""Data quality checks: key integrity within and across domains, malformed text, rules and volumes."""
