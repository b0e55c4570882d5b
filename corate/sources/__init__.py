"""Sources and sinks: the message log, the cell store and its result tables."""
