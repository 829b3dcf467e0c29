"""Helpers for writing and inspecting test files."""

import gzip
import json
from pathlib import Path


def write_lines(root: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(root)


def files_under(root: Path) -> dict[Path, int]:
    """Map each file under ``root`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def json_lines_in(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in sorted(directory.glob("part-*"))
        for line in path.read_bytes().splitlines()
    ]
