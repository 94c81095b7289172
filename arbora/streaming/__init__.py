"""Structured Streaming versions of the batch jobs: rows arrive as files, are
transformed by the same operators, and are appended to a parquet table.

The parquet file sink keeps a commit log next to the output and the query
keeps offsets in its checkpoint folder, so a stopped job restarts where it
stopped: every input file is taken once and no output row is lost or written
twice.
"""

from arbora.streaming.files import append_stream, read_stream

__all__ = ["append_stream", "read_stream"]
