"""Stable row ids.

A pair's id is a hash of where its two messages sit in the log, so a retried
or replayed write produces the same id instead of a new random one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_layout(hex32: Column) -> Column:
    """32 hex digits laid out as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def stable_id(*parts: Column) -> Column:
    """Lowercase hex MD5 of the parts joined by ``:``, in UUID layout."""
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return uuid_layout(F.md5(text))


def pack_id(text: Column) -> Column:
    """An id in UUID layout as its 16 bytes, which shuffle at half the size; NULL for any other text."""
    packed = F.unhex(F.translate(text, "-", ""))
    return F.when(unpack_id(packed) == text, packed)


def unpack_id(packed: Column) -> Column:
    """The id whose bytes :func:`pack_id` gave."""
    return F.when(packed.isNotNull(), uuid_layout(F.lower(F.hex(packed))))
