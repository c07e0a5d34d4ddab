"""Data quality audits that show which records the reports would silently drop, and why."""
