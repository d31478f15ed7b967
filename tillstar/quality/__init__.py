"""Data quality: the check suite, quarantine and load audits."""
