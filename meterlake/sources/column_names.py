"""Resolve collisions between column names derived from the data.

Payloads distinguish ``value`` from ``Value``, but Spark is case-insensitive. A colliding name is
stored with a checksum suffix, which allows the original name to be recovered.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable


def _checksum(name: str) -> str:
    return f"{zlib.crc32(name.encode()):08x}"


def resolve_name_collisions(
    names: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each name to a stored name that is unique and not in ``taken``, ignoring case."""
    used_names = {"", *(name.lower() for name in taken)}
    stored_names = {}
    for name in sorted(names, key=lambda name: (name != name.lower(), name)):
        stored_names[name] = (
            f"{name}~{_checksum(name)}" if name.lower() in used_names else name
        )
        used_names.add(stored_names[name].lower())
    return stored_names


def original_name(stored: str) -> str:
    """Strip the checksum suffix added by :func:`resolve_name_collisions`, if present."""
    name, separator, checksum = stored.rpartition("~")
    return name if separator and checksum == _checksum(name) else stored
