"""Dashboard measures, trade and port analyses, and audits."""
