"""Data quality rules, audits and diagnostic reports for failed loads."""
