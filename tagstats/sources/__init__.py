"""Sources and sinks: tables, text lines, count lines, guarded overwrites, scratch space."""
