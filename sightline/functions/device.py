"""Device expressions: pseudonymous keys, distance, names and vendor prefixes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Name shown for devices that advertise none.
UNNAMED = "Others"
#: Vendor shown when the address prefix is not registered ("unknown").
UNKNOWN_VENDOR = "Unbekannt"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salted_hash(mac: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of the address followed directly by the salt."""
    return F.sha2(F.concat(_col(mac), F.lit(salt)), 256)


def pseudonymized_key(mac: Column | str, mac_hash: Column | str, salt: str) -> Column:
    """The salted hash where an address is present, else the existing key.

    Newer rows carry a blank address; hashing it would give every such row the
    same key, so their key is kept.
    """
    mac_c = _col(mac)
    return F.when(mac_c != F.lit(""), salted_hash(mac_c, salt)).otherwise(_col(mac_hash))


def path_loss_distance(rssi: Column | str, ref_rssi: Column | float = -60.0,
                       exponent: Column | float = 2.0) -> Column:
    """Log-distance path-loss estimate in metres: 10^((ref_rssi - rssi) / (10 n)).

    Exponent presets are 2 for open space, 3 indoors and 4 in crowded rooms.
    """
    ref = ref_rssi if isinstance(ref_rssi, Column) else F.lit(float(ref_rssi))
    n = exponent if isinstance(exponent, Column) else F.lit(float(exponent))
    return F.pow(F.lit(10.0), (ref - _col(rssi).cast("double")) / (F.lit(10.0) * n))


def normalized_name(name: Column | str) -> Column:
    """NULL or empty names become ``Others``; whitespace and case are kept."""
    return F.coalesce(F.nullif(_col(name), F.lit("")), F.lit(UNNAMED))


def name_matches(name: Column | str, terms: Iterable[str] | str) -> Column:
    """Case-insensitive substring match of every non-empty term (AND).

    Terms are not trimmed. No terms matches every row, including NULL names.
    """
    if isinstance(terms, str):
        terms = [terms]
    cond = F.lit(True)
    for term in terms:
        if term:
            cond = cond & F.lower(_col(name)).contains(F.lower(F.lit(term)))
    return cond


def vendor_prefix(mac: Column | str) -> Column:
    """First three ``:``-separated parts of the lower-cased address (fewer if
    it has fewer); NULL for a blank address, which has no vendor."""
    mac_c = _col(mac)
    return F.when(mac_c != F.lit(""), F.substring_index(F.lower(mac_c), ":", 3))
