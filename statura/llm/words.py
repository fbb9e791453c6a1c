"""Words of a text as bytes: runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""

from __future__ import annotations

_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """All words of a text in order; null has none."""
    return (text or "").encode("utf-8", "replace").translate(_SPACED).split()
