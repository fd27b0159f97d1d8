"""Readers for change logs, source databases and directories of exported tables."""
