"""Change data capture on Spark: from a change log to lakes, replicas, notifications and reports."""
