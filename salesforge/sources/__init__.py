"""Sources and sinks: export sheets, workbook files and the layered table store."""
