"""Tree positions: hex-encoded nodes to bit strings and readable paths.

A node is a hex string. Its bits, with trailing zeros dropped, are a
sequence of tokens read from the left; each token is a prefix, value bits
(some bits in between are skipped), and one terminator bit. Everything is
a column expression (regular expressions and higher-order functions), so
decoding runs inside the scan with no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token layouts: prefix, then value bits 'v' and skipped bits '-', then a
# terminator bit; the label is the value plus the offset.
TOKEN_LAYOUTS = [
    ("01", "vv", 0),
    ("100", "vv", 4),
    ("101", "vvv", 8),
    ("110", "vv-v-vvv", 16),
    ("1110", "vvv-vvv-v-vvv", 80),
]


def hex_bits(node: Column | str) -> Column:
    """Hex text to bits, 4 per digit, most significant first (case-insensitive)."""
    c = F.col(node) if isinstance(node, str) else node
    digits = F.split(F.upper(c), "")
    return F.array_join(F.transform(digits, lambda d: F.lpad(F.conv(d, 16, 2), 4, "0")), "")


def _token_pattern() -> str:
    alternatives = [f"{prefix}[01]{{{len(layout) + 1}}}" for prefix, layout, _ in TOKEN_LAYOUTS]
    return r"\G(?:" + "|".join(alternatives) + ")"


def _token_label(t: Column) -> Column:
    expr = None
    for prefix, layout, offset in TOKEN_LAYOUTS:
        start = len(prefix) + 1
        parts = [F.substring(t, start + i, 1) for i, ch in enumerate(layout) if ch == "v"]
        value = F.conv(F.concat(*parts), 2, 10).cast("int") + F.lit(offset)
        cond = F.startswith(t, F.lit(prefix))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.cast("string")


def decode_path(node: Column | str) -> Column:
    """The materialised path of a hex node, e.g. '6AC0' -> '/2/1/'; NULL gives '/'.

    Decoding stops silently at an unknown prefix or when too few bits remain.
    """
    bits = F.regexp_replace(hex_bits(node), "0+$", "")
    tokens = F.regexp_extract_all(bits, F.lit(_token_pattern()), 0)
    steps = F.transform(tokens, lambda t: F.concat(
        _token_label(t), F.when(F.substring(t, -1, 1) == "1", F.lit("/")).otherwise(F.lit("."))))
    return F.concat(F.lit("/"), F.coalesce(F.array_join(steps, ""), F.lit("")))


def path_depth(path: Column | str) -> Column:
    """The number of levels of a materialised path: '/' is 0, '/2/1/' is 2."""
    c = F.col(path) if isinstance(path, str) else path
    return F.size(F.filter(F.split(c, "[/.]"), lambda x: x != "")).cast("int")
