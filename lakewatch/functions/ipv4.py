"""IPv4 addresses and CIDR networks as numbers.

An address is valid only as four decimal octets 0-255; a network additionally needs
'/' and a mask 0-32.  Anything else maps to NULL, so IPv6 and junk never match a range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(\d{1,3})"
ADDRESS_RE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
NETWORK_RE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}/(\d{{1,2}})\z"


def _octets_number(text: Column, pattern: str) -> Column:
    parts = [F.regexp_extract(text, pattern, i).try_cast("long") for i in range(1, 5)]
    valid = text.rlike(pattern)
    for p in parts:
        valid = valid & (p <= 255)
    number = (
        F.shiftleft(parts[0], 24) + F.shiftleft(parts[1], 16) + F.shiftleft(parts[2], 8) + parts[3]
    )
    return F.when(valid, number)


def ip_number(text: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted quad, else NULL."""
    return _octets_number(text, ADDRESS_RE)


def network_mask(text: Column) -> Column:
    """The mask of a valid network text, else NULL."""
    mask = F.regexp_extract(text, NETWORK_RE, 5).try_cast("int")
    return F.when(network_start(text).isNotNull(), mask)


def network_start(text: Column) -> Column:
    """Number of the network's address as written (host bits kept), or NULL if invalid."""
    mask = F.regexp_extract(text, NETWORK_RE, 5).try_cast("int")
    return F.when(mask <= 32, _octets_number(text, NETWORK_RE))


def block_size(mask: Column) -> Column:
    """2^(32-mask) as a long, so a /0 block spans all 2^32 addresses."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), 32 - mask)


def network_end(text: Column) -> Column:
    """Last address of the network: start + 2^(32-mask) - 1."""
    return network_start(text) + block_size(network_mask(text)) - 1


def with_network_range(df, col: str = "network", prefix: str = "ip_"):
    """Adds ``{prefix}start``, ``{prefix}end`` and ``mask`` for a CIDR text column."""
    c = F.col(col)
    return (
        df.withColumn("mask", network_mask(c))
        .withColumn(f"{prefix}start", network_start(c))
        .withColumn(f"{prefix}end", F.col(f"{prefix}start") + block_size(F.col("mask")) - 1)
    )
