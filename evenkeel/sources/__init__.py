"""Sources and sinks: text and key,value files, tables, snapshot writes."""
