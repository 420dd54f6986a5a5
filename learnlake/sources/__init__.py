"""Sources and sinks: table scans, raw telemetry, archive files, report and event writers."""
