"""Report writers: one small file per result under a stable name."""

from crashlens.sinks.reports import (
    read_file_lines,
    read_report_lines,
    report_table_lines,
    write_scalar_report,
    write_table_report,
)

__all__ = ["read_file_lines", "read_report_lines", "report_table_lines",
           "write_scalar_report", "write_table_report"]
