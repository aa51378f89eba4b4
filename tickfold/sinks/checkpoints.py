"""Inspect a file stream's checkpoint to find the input files of each batch.

This guards against silent data loss on restart. The Kafka source can fail on data loss, but the
file source can't: if a file from an uncommitted batch is missing, Spark replays the batch without
it and only logs a warning.
"""

import json
from collections.abc import Iterator
from urllib.parse import unquote

from tickfold.files import Location

_OFFSET_HEADER_LINES = 2


def _list_log_files(folder: Location) -> dict[int, str]:
    candidates = ((name.removesuffix(".compact"), name) for name in folder.names())
    return {int(stem): name for stem, name in candidates if stem.isdigit()}


def _read_source_offsets(checkpoint: Location, batch_id: int) -> dict[int, int]:
    """Return each file source's end offset (inclusive) for the given batch."""
    lines = (
        (checkpoint / f"offsets/{batch_id}").read_text().splitlines()
        if batch_id >= 0
        else []
    )
    return {
        source: json.loads(line)["logOffset"]
        for source, line in enumerate(lines[_OFFSET_HEADER_LINES:])
        if line.startswith('{"logOffset"')
    }


def _read_source_log(
    checkpoint: Location, source: int, start_offset: int
) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, path)`` for each file in a source's log after ``start_offset``."""
    log = checkpoint / f"sources/{source}"
    for offset, name in _list_log_files(log).items():
        for line in (
            (log / name).read_text().splitlines() if offset > start_offset else ()
        ):
            if (
                line.startswith('{"path"')
                and (entry := json.loads(line))["batchId"] > start_offset
            ):
                yield entry["batchId"], unquote(entry["path"])


def last_committed_batch(checkpoint: Location) -> int:
    """Return the id of the last committed batch, or -1 if there is none."""
    return max(_list_log_files(checkpoint / "commits"), default=-1)


def traceable_batches(checkpoint: Location) -> list[int]:
    """List the batches, committed or not, whose input files the checkpoint still identifies."""
    offset_files = _list_log_files(checkpoint / "offsets")
    return sorted(
        batch_id
        for batch_id in offset_files
        if batch_id == 0 or batch_id - 1 in offset_files
    )


def batch_files(checkpoint: Location, batch_id: int) -> set[str]:
    """Return a batch's input files from the stream's first source."""
    start_offset, end_offset = (
        _read_source_offsets(checkpoint, batch).get(0, -1)
        for batch in (batch_id - 1, batch_id)
    )
    return {
        path
        for offset, path in _read_source_log(checkpoint, 0, start_offset)
        if offset <= end_offset
    }


def pending_files(checkpoint: Location) -> Iterator[str]:
    """Yield input files that are in the source logs but not yet in a committed batch."""
    committed_offsets = _read_source_offsets(
        checkpoint, last_committed_batch(checkpoint)
    )
    for source in _list_log_files(checkpoint / "sources"):
        for _, path in _read_source_log(
            checkpoint, source, committed_offsets.get(source, -1)
        ):
            yield path


def require_pending_files(checkpoint: Location) -> None:
    """Raise ``FileNotFoundError`` if a pending input file is missing."""
    for path in pending_files(checkpoint):
        if not Location(checkpoint.spark, path).exists():
            raise FileNotFoundError(
                f"{path} vanished before {checkpoint.path} had finished it"
            )
