"""Sinks for reports and for tables whose writes can be safely retried after a failure."""
