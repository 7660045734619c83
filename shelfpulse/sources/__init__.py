"""Input tables with their declared schemas, and the output tables that jobs publish to."""
