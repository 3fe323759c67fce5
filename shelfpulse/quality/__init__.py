"""Audits of the stored tables and reports on scraping runs."""
