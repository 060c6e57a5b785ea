"""Sources and sinks: source tables, CSV, staging zones and warehouse targets."""
