"""Column expressions for IPv4 and IPv6 address literals.

Spark has no address type, so an address is carried as two columns:

* ``family``: 4 or 6;
* ``hex``: the address as fixed-width lower-case hex, 8 digits for IPv4 and 32
  for IPv6.  Within one family, string order is numeric order, and a network
  prefix is a string prefix, which turns prefix matching into equality joins.

Accepted literals:

* IPv4: one to four dot-separated decimal parts (leading zeros are decimal),
  the last part filling the remaining bytes: ``a.b.c.d`` each at most 255,
  ``a.b.c`` with ``c`` below 2^16, ``a.b`` with ``b`` below 2^24, ``a`` below 2^32.
* IPv6: colon-separated hex groups, case-insensitive, optionally in square
  brackets, with at most one ``::`` and an optional dotted IPv4 tail.
  Addresses in ``::ffff:0:0/96`` are IPv4 addresses written in IPv6 form.

Anything else, zone ids, spaces and the empty string included, is not a literal.
Canonical text is dotted decimal for IPv4 and the RFC 5952 form for IPv6: lower
case, leading zeros dropped, the longest run of two or more zero groups (the
first on a tie) written as ``::``.

The parsers are DataFrame transforms that add their intermediate values as
columns one step at a time.  Each step refers to the previous one by name, so
the expression tree stays linear in size; written as one nested expression,
every reuse of a sub-expression would copy it.  Everything is a built-in
expression: no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IPV4_HEX_DIGITS = 8
IPV6_HEX_DIGITS = 32
# Hex prefix of the IPv4-mapped IPv6 block ::ffff:0:0/96.
MAPPED_IPV4_PREFIX = "00000000000000000000ffff"
# The loopback address an empty host name stands for.
LOOPBACK_HEX = "7f000001"
LOOPBACK_TEXT = "127.0.0.1"

_IPV4_TEXT = r"^[0-9]+(\.[0-9]+){0,3}\z"
_IPV4_DOTTED_QUAD = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"
_IPV6_CHARS = r"^[0-9a-f:]+\z"
_IPV6_FULL = r"^[0-9a-f]{1,4}(:[0-9a-f]{1,4}){7}\z"
_IPV6_GROUPS = r"^([0-9a-f]{1,4}(:[0-9a-f]{1,4})*)?\z"
_IPV6_DOTTED_TAIL = r"^(.*:)([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"

_TMP = "__ip_"


def _c(name: str) -> Column:
    return F.col(_TMP + name)


def _drop_tmp(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_TMP)])


def _emit(df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """Add ``outputs`` and drop the helper columns, behind an optimizer barrier.

    The outputs come out of a one-row generator (``inline`` of a one-element
    array).  A filter or an inferred ``IS NOT NULL`` on them cannot be pushed
    below a generator, so the optimizer never substitutes the whole parse into
    a predicate; without this, every such pushdown would copy the staged
    expressions into one tree far too large to compile.  Exactly one row comes
    out per input row.
    """
    keep = [c for c in df.columns if not c.startswith(_TMP) and c not in outputs]
    packed = F.struct(*[expr.alias(name) for name, expr in outputs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def _decimal_part(part: Column) -> Column:
    """A decimal digit string as BIGINT; NULL when it has over ten digits."""
    digits = F.regexp_replace(part, "^0+", "")
    return (F.when(digits == "", F.lit(0).cast("bigint"))
            .when(F.length(digits) <= 10, digits.cast("bigint")))


def _hex_digits(value: Column, width: int) -> Column:
    return F.lpad(F.lower(F.hex(value)), width, "0")


def _with_ipv4_value(df: DataFrame, text: Column, out: str, dotted_quad_only: bool) -> DataFrame:
    """Add ``out``: the 32-bit value of an IPv4 literal as BIGINT, or NULL."""
    pattern = _IPV4_DOTTED_QUAD if dotted_quad_only else _IPV4_TEXT
    df = df.withColumn(_TMP + "v4parts", F.when(text.rlike(pattern), F.split(text, r"\.")))
    df = df.withColumns({_TMP + f"v4p{i}": _decimal_part(F.get(_c("v4parts"), i)) for i in range(4)})
    n = F.size(_c("v4parts"))
    a, b, c, d = (_c(f"v4p{i}") for i in range(4))
    value = (F.when((n == 1) & (a < 2 ** 32), a)
             .when((n == 2) & (a <= 255) & (b < 2 ** 24), a * 2 ** 24 + b)
             .when((n == 3) & (a <= 255) & (b <= 255) & (c < 2 ** 16),
                   a * 2 ** 24 + b * 2 ** 16 + c)
             .when((n == 4) & (a <= 255) & (b <= 255) & (c <= 255) & (d <= 255),
                   a * 2 ** 24 + b * 2 ** 16 + c * 2 ** 8 + d))
    return df.withColumn(out, F.when(_c("v4parts").isNotNull(), value))


def _with_ipv6_hex(df: DataFrame, text: Column, out: str, allow_brackets: bool) -> DataFrame:
    """Add ``out``: the 32 hex digits of an IPv6 literal, or NULL."""
    lowered = F.lower(text)
    if allow_brackets:
        lowered = F.when(lowered.rlike(r"^\[.*\]\z"),
                         lowered.substr(F.lit(2), F.length(lowered) - 2)).otherwise(lowered)
    df = df.withColumn(_TMP + "l", F.when(lowered.contains(":"), lowered))
    # A dotted IPv4 tail becomes the last two hex groups.
    df = df.withColumns({_TMP + f"o{i}": F.when(_c("l").rlike(_IPV6_DOTTED_TAIL),
                                                F.regexp_extract(_c("l"), _IPV6_DOTTED_TAIL, i + 2).cast("int"))
                         for i in range(4)})
    o = [_c(f"o{i}") for i in range(4)]
    tail_ok = (o[0] <= 255) & (o[1] <= 255) & (o[2] <= 255) & (o[3] <= 255)
    with_tail = F.concat(F.regexp_extract(_c("l"), _IPV6_DOTTED_TAIL, 1),
                         _hex_digits(o[0] * 256 + o[1], 4), F.lit(":"),
                         _hex_digits(o[2] * 256 + o[3], 4))
    df = df.withColumn(_TMP + "x", F.when(o[0].isNull(), _c("l")).when(tail_ok, with_tail))
    x = _c("x")
    df = df.withColumns({
        _TMP + "full": x.rlike(_IPV6_FULL),
        _TMP + "dc": F.length(x) - F.length(F.replace(x, F.lit("::"), F.lit(""))),
        _TMP + "left": F.substring_index(x, "::", 1),
        _TMP + "right": F.substring_index(x, "::", -1),
    })
    df = df.withColumns({
        _TMP + "nl": F.when(_c("left") == "", 0).otherwise(F.size(F.split(_c("left"), ":"))),
        _TMP + "nr": F.when(_c("right") == "", 0).otherwise(F.size(F.split(_c("right"), ":"))),
    })
    compressed = ((_c("dc") == 2) & ~x.contains(":::")
                  & _c("left").rlike(_IPV6_GROUPS) & _c("right").rlike(_IPV6_GROUPS)
                  & (_c("nl") + _c("nr") <= 7))
    df = df.withColumn(_TMP + "ok6", x.rlike(_IPV6_CHARS) & (_c("full") | compressed))
    all_groups = F.split(x, ":")
    left_groups = F.split(_c("left"), ":")
    right_groups = F.split(_c("right"), ":")
    groups = []
    for i in range(8):
        group = (F.when(_c("full"), F.get(all_groups, i))
                 .when(F.lit(i) < _c("nl"), F.get(left_groups, i))
                 .when(F.lit(i) >= 8 - _c("nr"), F.get(right_groups, F.lit(i) - (8 - _c("nr"))))
                 .otherwise(F.lit("0")))
        groups.append(F.lpad(group, 4, "0"))
    return df.withColumn(out, F.when(_c("ok6"), F.concat(*groups)))


def with_ip(df: DataFrame, text: str | Column, family: str = "family", hex_: str = "hex",
            allow_brackets: bool = True, map_ipv4: bool = True) -> DataFrame:
    """Add ``family`` and ``hex`` columns for an address literal (NULL if none).

    With ``map_ipv4``, IPv4-mapped IPv6 literals come out as family 4.
    """
    text = F.col(text) if isinstance(text, str) else text
    df = _with_ipv4_value(df, text, _TMP + "v4", dotted_quad_only=False)
    df = _with_ipv6_hex(df, text, _TMP + "v6", allow_brackets)
    v4, v6 = _c("v4"), _c("v6")
    mapped = v6.startswith(MAPPED_IPV4_PREFIX) if map_ipv4 else F.lit(False)
    return _emit(df, {
        family: F.when(v4.isNotNull(), 4).when(v6.isNotNull(), F.when(mapped, 4).otherwise(6)).cast("int"),
        hex_: (F.when(v4.isNotNull(), _hex_digits(v4, IPV4_HEX_DIGITS))
               .when(mapped, v6.substr(25, 8))
               .otherwise(v6)),
    })


def with_network(df: DataFrame, text: str | Column, family: str = "family", hex_: str = "hex",
                 prefix_len: str = "prefix_len", error: str = "error") -> DataFrame:
    """Parse CIDR text ``ADDRESS/LENGTH`` into family, hex, prefix length and an error.

    ``error`` is NULL for a valid block, ``host_bits`` when address bits are set
    beyond the prefix, and ``syntax`` for anything else.  IPv4 blocks need four
    decimal parts; IPv6 blocks take the IPv6 literal syntax without brackets.
    """
    text = F.col(text) if isinstance(text, str) else text
    cidr = r"^([^/]+)/([0-9]{1,3})\z"
    df = df.withColumns({
        _TMP + "addr": F.when(text.rlike(cidr), F.regexp_extract(text, cidr, 1)),
        _TMP + "len": F.when(text.rlike(cidr), F.regexp_extract(text, cidr, 2).cast("int")),
    })
    df = _with_ipv4_value(df, _c("addr"), _TMP + "v4", dotted_quad_only=True)
    df = _with_ipv6_hex(df, _c("addr"), _TMP + "v6", allow_brackets=False)
    v4, v6, length = _c("v4"), _c("v6"), _c("len")
    df = df.withColumns({
        _TMP + "family": F.when(v4.isNotNull() & (length <= 32), 4)
                          .when(v6.isNotNull() & (length <= 128), 6).cast("int"),
        _TMP + "hex": F.when(v4.isNotNull() & (length <= 32), _hex_digits(v4, IPV4_HEX_DIGITS))
                       .when(v6.isNotNull() & (length <= 128), v6),
    })
    df = df.withColumn(_TMP + "len", F.when(_c("family").isNotNull(), length))
    return _emit(df, {
        family: _c("family"),
        hex_: _c("hex"),
        prefix_len: _c("len"),
        error: F.when(_c("family").isNull(), F.lit("syntax"))
                .when(network_hex(_c("hex"), _c("len")) != _c("hex"), F.lit("host_bits")),
    })


def with_ip_text(df: DataFrame, family: str, hex_: str, out: str) -> DataFrame:
    """Add ``out``: canonical text of the address given as family and hex digits."""
    fam, h = F.col(family), F.col(hex_)
    df = df.withColumns({_TMP + f"g{i}": F.when(fam == 6, F.regexp_replace(h.substr(4 * i + 1, 4), "^0{1,3}", ""))
                         for i in range(8)})
    groups = [_c(f"g{i}") for i in range(8)]
    df = df.withColumn(_TMP + "padded", F.concat(F.lit(":"), F.concat_ws(":", *groups), F.lit(":")))
    padded = _c("padded")
    # The longest run of zero groups is found by trying the longest run first:
    # at the first length that occurs, its first occurrence is a maximal run.
    runs = range(8, 1, -1)
    df = df.withColumns({_TMP + f"pos{run}": F.locate(":" + "0:" * run, padded) for run in runs})
    text = F.concat_ws(":", *groups)
    for run in reversed(runs):
        needle_len = 1 + 2 * run
        pos = _c(f"pos{run}")
        before = padded.substr(F.lit(2), pos - 2)
        after = F.regexp_replace(padded.substr(pos + needle_len, F.lit(64)), ":\\z", "")
        text = F.when(pos > 0, F.concat(before, F.lit("::"), after)).otherwise(text)
    ipv4 = F.concat_ws(".", *[F.conv(h.substr(2 * i + 1, 2), 16, 10) for i in range(4)])
    return _emit(df, {out: F.when(fam == 4, ipv4).when(fam == 6, text)})


def _prefix_parts(hex_: Column, prefix_len: Column):
    whole = (prefix_len / 4).cast("int")
    bits = (prefix_len % 4).cast("int")
    kept = hex_.substr(F.lit(1), whole)
    nibble = F.conv(hex_.substr(whole + 1, F.lit(1)), 16, 10).cast("int")
    rest = F.length(hex_) - whole - F.when(bits > 0, 1).otherwise(0)
    return kept, nibble, bits, rest


def network_hex(hex_: Column, prefix_len: Column) -> Column:
    """The address with every bit after the first ``prefix_len`` cleared."""
    kept, nibble, bits, rest = _prefix_parts(hex_, prefix_len)
    keep_mask = F.when(bits == 1, 8).when(bits == 2, 12).otherwise(14)
    middle = F.when(bits > 0, F.lower(F.hex(nibble.bitwiseAND(keep_mask)))).otherwise(F.lit(""))
    return F.concat(kept, middle, F.repeat(F.lit("0"), rest))


def last_hex(hex_: Column, prefix_len: Column) -> Column:
    """The address with every bit after the first ``prefix_len`` set (block end)."""
    kept, nibble, bits, rest = _prefix_parts(hex_, prefix_len)
    fill_mask = F.when(bits == 1, 7).when(bits == 2, 3).otherwise(1)
    middle = F.when(bits > 0, F.lower(F.hex(nibble.bitwiseOR(fill_mask)))).otherwise(F.lit(""))
    return F.concat(kept, middle, F.repeat(F.lit("f"), rest))
