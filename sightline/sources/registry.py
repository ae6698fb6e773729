"""Vendor prefix registry.

The registry is published as text: entry lines look like
``0A-3F-12   (hex)\t\tVendor name`` and each has a ``(base 16)`` twin and
address lines, which are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_MARK = "(hex)"
# Leading or trailing whitespace of any kind, tabs included.
_EDGE_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def load_vendor_registry(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, value)`` registry lines into ``(oui, vendor)``.

    Only lines containing ``(hex)`` count. The text before the first mark,
    stripped, lower-cased and with ``-`` changed to ``:``, is the prefix; the
    text after it up to any further mark, stripped, is the vendor. A prefix
    listed again later is renamed: the highest ``line_no`` wins.
    """
    entries = lines.where(F.col("value").contains(HEX_MARK)).select(
        "line_no",
        F.translate(F.lower(_strip(F.split_part("value", F.lit(HEX_MARK), F.lit(1)))), "-", ":").alias("oui"),
        _strip(F.split_part("value", F.lit(HEX_MARK), F.lit(2))).alias("vendor"))
    return entries.groupBy("oui").agg(F.max_by("vendor", "line_no").alias("vendor"))
