"""Locations as text: one spelling for each, whatever the working directory."""

from __future__ import annotations

import os


def is_local(path: str) -> bool:
    """Whether the operating system can open the path (a local disk or a mounted share)."""
    return path.startswith("file:") or "://" not in path


def plain_path(path: str) -> str:
    """``/x`` for ``/x``, ``file:/x`` and ``file:///x``; other schemes keep their text."""
    if not is_local(path):
        return path.rstrip("/")
    return os.path.realpath("/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path)


def overlap(a: str, b: str) -> bool:
    """Whether one location is, contains or lies inside the other."""
    a, b = (plain_path(p).rstrip("/") + "/" for p in (a, b))
    return a.startswith(b) or b.startswith(a)
