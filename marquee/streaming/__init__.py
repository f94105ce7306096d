"""Incremental jobs over newly landed files, as Structured Streaming queries.

Every query reads landed-file rows with the file stream source, processes each micro-batch
in ``foreachBatch`` and writes its output under a folder keyed by the micro-batch id, with
overwrite. ``foreachBatch`` is at-least-once: a replayed micro-batch rewrites its own folder
and duplicates nothing. The checkpoint records which source files were read, so a restart
reads no file twice, and a new checkpoint with a new store replays everything.
"""
from marquee.streaming.corrections import stream_corrections
from marquee.streaming.folder import route_folder
from marquee.streaming.merge import stream_merge

__all__ = [ "route_folder", "stream_corrections", "stream_merge"]
