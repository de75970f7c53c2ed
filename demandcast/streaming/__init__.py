"""Structured Streaming jobs over arriving collection lines.

Lines arrive as files in a folder.  Every micro-batch is written under its own ``batch_id`` folder with
overwrite, so a batch replayed after a stop (same id, same files, as recorded in the checkpoint's offset log)
replaces its earlier partial output instead of adding to it: the stored tables see each line exactly once.
"""
