"""Readers of tables and topics, sinks, and the shared folders jobs write to."""
