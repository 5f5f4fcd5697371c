"""Concurrent writers to the same table do not cause lost updates."""

from __future__ import annotations

import errno
import multiprocessing
import os
from pathlib import Path

import pytest

from wardlake.sinks.versions import VersionHistory
from wardlake.storage import Folder

WRITERS, COMMITS = 4, 40


def commit_many(root: str, writer: int, all_ready) -> None:
    history = VersionHistory(Folder(root))
    all_ready.wait(60)
    for i in range(COMMITS):
        history.commit(
            lambda partitions, write_id=f"{writer}-{i}": {
                "": [*partitions.get("", ()), write_id]
            },
            {},
        )


def test_concurrent_processes_do_not_lose_commits(tmp_path):
    context = multiprocessing.get_context("spawn")
    barrier = context.Barrier(WRITERS)
    writers = [
        context.Process(target=commit_many, args=(str(tmp_path), i, barrier))
        for i in range(WRITERS)
    ]
    for writer in writers:
        writer.start()
    for writer in writers:
        writer.join(120)
    latest = VersionHistory(Folder(str(tmp_path))).newest()
    assert [writer.exitcode for writer in writers] == [0] * WRITERS
    assert (
        latest.number
        == len(latest.partitions[""])
        == len(set(latest.partitions[""]))
        == WRITERS * COMMITS
    )


def test_conflicting_commit_retries_against_latest_version(tmp_path):
    history = VersionHistory(Folder(str(tmp_path)))
    snapshots = []

    def update_partitions(partitions):
        if not snapshots:
            history.commit(lambda _: {"day=1": ["winner"]}, {})
        snapshots.append(partitions)
        return {**partitions, "day=2": ["loser"]}

    assert history.commit(update_partitions, {}).partitions == {
        "day=1": ["winner"],
        "day=2": ["loser"],
    }
    assert snapshots == [{}, {"day=1": ["winner"]}] and history.numbers() == [0, 1, 2]


@pytest.mark.parametrize("has_hard_links", [True, False])
def test_exclusive_write_does_not_overwrite_or_leave_temp_files(
    tmp_path, monkeypatch, has_hard_links
):
    def raise_unsupported(*_):
        raise OSError(errno.ENOTSUP, "no hard links")

    if not has_hard_links:
        monkeypatch.setattr(os, "link", raise_unsupported)
    folder = Folder(str(tmp_path))
    folder.write("name", b"first", exclusive=True)
    with pytest.raises(FileExistsError):
        folder.write("name", b"second", exclusive=True)
    assert list(map(Path.read_bytes, tmp_path.iterdir())) == [b"first"]
