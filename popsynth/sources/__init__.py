"""Readers, landing, wage sheets, the table catalog and sinks."""
