"""Sources and sinks: stored tables, provider payload files, CSV and JSON exports, layers."""
