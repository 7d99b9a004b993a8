"""IPv4 address and CIDR range tests as column expressions.

Spark has no address type, so an address is validated with a regular
expression and turned into a 32-bit number; a range test is then two integer
comparisons, which stays inside generated code and can drive range joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four decimal numbers 0 to 255 (up to three digits each) joined by
# dots, nothing else.
_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4_SHAPE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

# Private address space (RFC 1918).
PRIVATE_CIDRS = ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_ipv4(col: Column | str) -> Column:
    """True when the text is a well-formed IPv4 address."""
    return F.coalesce(_col(col).rlike(_IPV4_SHAPE), F.lit(False))


def _octet(c: Column, i: int) -> Column:
    return F.substring_index(F.substring_index(c, ".", i + 1), ".", -1).try_cast("long")


def ipv4_to_long(col: Column | str) -> Column:
    """a.b.c.d to a*2^24 + b*2^16 + c*2^8 + d; NULL unless well-formed IPv4.

    The shape is checked by one regular expression; octets are then cut out
    with ``substring_index``, which keeps the expression small enough for
    whole-stage code generation when several tests use it.
    """
    c = _col(col)
    value = _octet(c, 0) * 16777216 + _octet(c, 1) * 65536 + _octet(c, 2) * 256 + _octet(c, 3)
    return F.when(is_ipv4(c), value)


def _private_octets(c: Column) -> Column:
    a, b = _octet(c, 0), _octet(c, 1)
    return (a == 10) | ((a == 172) & b.between(16, 31)) | ((a == 192) & (b == 168))


def cidr_bounds(cidr: str) -> tuple[int, int]:
    """First and last address number of an ``a.b.c.d/n`` range (driver-side literal)."""
    base, bits = cidr.split("/")
    a, b, c, d = (int(x) for x in base.split("."))
    n = int(bits)
    value = (a << 24) | (b << 16) | (c << 8) | d
    size = 1 << (32 - n)
    start = value - value % size
    return start, start + size - 1


def cidr_bounds_col(cidr: Column | str) -> tuple[Column, Column]:
    """First and last address number of a range column; NULL when malformed."""
    c = F.col(cidr) if isinstance(cidr, str) else cidr
    base = ipv4_to_long(F.substring_index(c, "/", 1))
    bits_text = F.substring_index(c, "/", -1)
    bits = F.when(c.contains("/") & bits_text.rlike(r"^[0-9]{1,2}\z"), bits_text.cast("int"))
    bits = F.when((bits >= 0) & (bits <= 32), bits)
    size = F.pow(F.lit(2), 32 - bits).cast("long")
    start = base - F.pmod(base, size)
    return start, start + size - 1


def in_cidrs(address_long: Column, cidrs: tuple[str, ...] | list[str]) -> Column:
    """True when a numeric address lies in any of the given literal ranges."""
    test = F.lit(False)
    for cidr in cidrs:
        lo, hi = cidr_bounds(cidr)
        test = test | address_long.between(lo, hi)
    return test


def is_private_ipv4(col: Column | str) -> Column:
    """True for well-formed private IPv4 text, False for public, NULL if not IPv4."""
    c = _col(col)
    return F.when(is_ipv4(c), F.coalesce(_private_octets(c), F.lit(False)))


def is_public_ipv4(col: Column | str) -> Column:
    """True only for well-formed IPv4 text outside private space."""
    c = _col(col)
    return is_ipv4(c) & ~F.coalesce(_private_octets(c), F.lit(False))
