"""Sources and sinks: topic records, trip CSV files and catalog tables."""
