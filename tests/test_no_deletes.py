"""The library never deletes or writes over files it did not make in the same run."""

from __future__ import annotations

import pathlib
import re

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "adpulse"

# File-removing calls and save modes that replace existing file output.
FORBIDDEN = [
    r'\.mode\(\s*"overwrite"\s*\)',
    r"\.mode\(\s*'overwrite'\s*\)",
    r"shutil\.rmtree",
    r"os\.remove\(",
    r"os\.unlink\(",
    r"\.delete\(",
    r"localCheckpoint",
]


def test_library_source_has_no_file_removal():
    offenders = []
    for path in LIBRARY.rglob("*.py"):
        text = path.read_text(encoding="utf-8")
        for pattern in FORBIDDEN:
            if re.search(pattern, text):
                offenders.append((path.name, pattern))
    assert offenders == []
