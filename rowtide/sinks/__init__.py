"""Output sinks: plain folders, tables with atomic commits, and the data lake."""
