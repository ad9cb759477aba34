"""Readers with declared schemas, result sinks and stream sources."""

from learnlytics.sources.sinks import (
    compact_changelog,
    latest_revision,
    materialize,
    read_changelog,
    read_folded,
    summed_deltas,
    write_batch_partition,
    write_result,
)
from learnlytics.sources.streams import stream_folder, stream_lines, stream_table, stream_topic
from learnlytics.sources.tables import (
    SCHEMAS,
    read_declared,
    read_table,
    scan_csv_glob,
    scan_csv_header,
    scan_csv_positional,
    scan_text,
    table_path,
)

__all__ = [
    "SCHEMAS", "compact_changelog", "latest_revision", "materialize", "read_changelog", "read_declared",
    "read_folded", "read_table", "scan_csv_glob", "scan_csv_header", "scan_csv_positional", "scan_text",
    "stream_folder", "stream_lines", "stream_table", "stream_topic", "summed_deltas",
    "table_path", "write_batch_partition", "write_result",
]
