"""Fault injection helpers for crash recovery tests."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from staymix.sources import files
from staymix.sources.scratch import scratch_scope
from staymix.streaming.run import Run


@contextmanager
def interrupted_before_publishing(table: str = "") -> Iterator[None]:
    """Fail an upsert into a keyed table whose path ends with ``table``, after its rows are written."""
    original_publish = files.publish_text

    def failing_publish(spark, path: str, text: str) -> None:
        if f"{table}/versions/" in path:
            raise InterruptedError(path)
        original_publish(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish_text", failing_publish)
        yield


@contextmanager
def interrupted_before_committing(spared: int) -> Iterator[None]:
    """Let ``spared`` micro-batches succeed, then fail the next after its output and state are written."""
    batch_counter = count()

    @contextmanager
    def failing_scratch_scope(spark) -> Iterator[None]:
        with scratch_scope(spark):
            yield
        if next(batch_counter) >= spared:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("staymix.streaming.run.scratch_scope", failing_scratch_scope)
        yield


def delete_last_commit(run: Run) -> None:
    """Delete the last checkpoint commit so its micro-batch is replayed, simulating a crash just after writing output."""
    commits_dir = Path(run.progress, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def restamp_last_batch(run: Run, shift_ms: int) -> Iterator[None]:
    """Fail a micro-batch before it runs, then set its offset log timestamp to the previous batch's plus ``shift_ms``."""

    def failing_scratch_scope(_spark) -> None:
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("staymix.streaming.run.scratch_scope", failing_scratch_scope)
        yield
    previous_file, last_file = sorted(
        Path(run.progress).glob("offsets/[0-9]*"), key=lambda path: int(path.name)
    )[-2:]
    previous_ms, last_ms = (
        json.loads(path.read_text().splitlines()[1])["batchTimestampMs"]
        for path in (previous_file, last_file)
    )
    last_file.write_text(
        last_file.read_text().replace(str(last_ms), str(previous_ms + shift_ms))
    )
    last_file.with_name(f".{last_file.name}.crc").unlink(missing_ok=True)
