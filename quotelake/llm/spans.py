"""Found stretches of text, and how reports write them."""

from __future__ import annotations

import hashlib
from typing import NamedTuple


class Span(NamedTuple):
    """A finding from ``start`` up to but not including ``end``, in code points."""

    kind: str
    start: int
    end: int


def written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def digest(spans: list[Span]) -> str:
    return hashlib.sha256(written(spans).encode()).hexdigest()
