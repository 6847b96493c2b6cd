"""Binary keys that sort like the values they stand for, at any depth and across types.

Comparing two keys byte by byte gives the order of an index on a field of mixed
types: first by type (:data:`TYPE_ORDER`), then by value.  Numbers compare by
value whatever their width, texts by code point, dates by instant.  Documents
compare field by field (type, name, value), lists element by element; one that
another begins with comes first.

:func:`order_key` builds the key of a column with a declared type from built-in
functions.  Schemaless values can nest without limit, so :func:`variant_order_key`
encodes them in Arrow batches.
"""

from __future__ import annotations

import datetime as dt
import math
import struct
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Document type order used when values of different types are compared, lowest first.
TYPE_ORDER = ["minkey", "null", "number", "string", "document", "array", "binary",
              "objectid", "boolean", "date", "regex", "code", "maxkey"]
RANK = {name: i for i, name in enumerate(TYPE_ORDER)}

LOWEST = bytes([RANK["minkey"]])
HIGHEST = bytes([RANK["maxkey"]])

_SIGN = -(1 << 63)
_EXACT = 1 << 53
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Keys of declared types are put together as hexadecimal text, because lists of binary values cannot be joined.
_NEXT, _END = "01", "00"


def _tag(name: str) -> str:
    return f"{RANK[name]:02X}"


def _long_hex(x: Column) -> Column:
    return F.lpad(F.hex(x), 16, "0")


def _double_hex(x: Column) -> Column:
    bits = F.call_function("reflect", F.lit("java.lang.Double"), F.lit("doubleToLongBits"), x + F.lit(0.0)).cast("long")
    return _long_hex(F.when(bits >= 0, bits.bitwiseXOR(F.lit(_SIGN))).otherwise(F.bitwise_not(bits)))


def _text_hex(x: Column) -> Column:
    """UTF-8 bytes with an end mark that sorts before every character."""
    escaped = F.replace(F.replace(x, F.lit("\x01"), F.lit("\x01\x02")), F.lit("\x00"), F.lit("\x01\x01"))
    return F.concat(F.hex(escaped), F.lit(_END))


def _fields_hex(fields: Iterable[tuple[Column, Column, T.DataType]]) -> list[Column]:
    return [F.concat(F.lit(_NEXT), tag, _text_hex(name), value)
            for name, (tag, value) in ((name, _typed_hex(value, kind)) for name, value, kind in fields)]


def _typed_hex(v: Column, kind: T.DataType) -> tuple[Column, Column]:
    """Type and value of a key, as hexadecimal text."""
    if isinstance(kind, T.NumericType):
        d = v.cast("double")
        # Large integers share their nearest double with others, so they follow it in full.
        whole = v if isinstance(kind, T.LongType) else F.coalesce(d.try_cast("long"), F.when(d < 0, _SIGN).otherwise(~_SIGN))
        name, value = "number", F.concat(_double_hex(d), _long_hex(F.when((F.abs(d) >= _EXACT) & ~F.isnan(d), whole).otherwise(F.lit(0)).bitwiseXOR(F.lit(_SIGN))))
    elif isinstance(kind, T.StringType):
        name, value = "string", _text_hex(v)
    elif isinstance(kind, T.BinaryType):
        name, value = "binary", _text_hex(F.hex(v))
    elif isinstance(kind, T.BooleanType):
        name, value = "boolean", F.when(v, "01").otherwise("00")
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        name, value = "date", _long_hex(F.unix_micros(v.cast("timestamp")).bitwiseXOR(F.lit(_SIGN)))
    elif isinstance(kind, T.ArrayType):
        name = "array"
        elements = F.transform(v, lambda e: F.concat(F.lit(_NEXT), *_typed_hex(e, kind.elementType)))
        value = F.concat(F.array_join(elements, ""), F.lit(_END))
    elif isinstance(kind, T.MapType):
        name = "document"
        entries = F.transform(F.array_sort(F.map_keys(v)), lambda k: _fields_hex([(k.cast("string"), v[k], kind.valueType)])[0])
        value = F.concat(F.array_join(entries, ""), F.lit(_END))
    elif isinstance(kind, T.StructType):
        name = "document"
        value = F.concat(*_fields_hex((F.lit(f.name), v[f.name], f.dataType) for f in kind.fields), F.lit(_END))
    elif isinstance(kind, T.NullType):
        return F.lit(_tag("null")), F.lit("")
    else:
        raise ValueError(f"no order is defined for {kind.simpleString()}")
    return F.when(v.isNull(), _tag("null")).otherwise(_tag(name)), F.when(v.isNull(), "").otherwise(value)


def order_key(v: Column, kind: T.DataType) -> Column:
    """Key of a column of type ``kind``; struct fields compare in their declared order, map entries by key."""
    return F.unhex(F.concat(*_typed_hex(v, kind)))


def key_type(key: Column) -> Column:
    """Name in :data:`TYPE_ORDER` of the type that a key stands for."""
    return F.element_at(F.array(*[F.lit(n) for n in TYPE_ORDER]), F.conv(F.hex(F.substring(key, 1, 1)), 16, 10).cast("int") + 1)


def _double_bytes(x: float) -> bytes:
    bits = int.from_bytes(struct.pack(">d", x + 0.0), "big")
    return (bits ^ (1 << 63) if bits < 1 << 63 else ~bits & (1 << 64) - 1).to_bytes(8, "big")


def _text_bytes(x: str) -> bytes:
    return x.encode().replace(b"\x01", b"\x01\x02").replace(b"\x00", b"\x01\x01") + b"\x00"


def _object_type(v: dict) -> str:
    """Objects stand for special values by their fields, as schemaless columns hold them."""
    for name, fields in (("minkey", {"$minKey"}), ("maxkey", {"$maxKey"}), ("objectid", {"oid", "bsontype"}),
                         ("regex", {"pattern", "flags"}), ("code", {"code"})):
        if fields <= v.keys():
            return name
    return "document"


def value_key(v) -> bytes:
    """Key of a plain Python value; equal to :func:`order_key` of the same value in a column."""
    if v is None:
        name, value = "null", b""
    elif isinstance(v, bool):
        name, value = "boolean", bytes([v])
    elif isinstance(v, (int, float, Decimal)):
        d = float(v)
        whole = 0 if math.isnan(d) or abs(d) < _EXACT else min(max(int(v if math.isfinite(d) else math.copysign(1 << 64, d)), _SIGN), ~_SIGN)
        name, value = "number", _double_bytes(d) + (whole - _SIGN).to_bytes(8, "big")
    elif isinstance(v, str):
        name, value = "string", _text_bytes(v)
    elif isinstance(v, bytes):
        name, value = "binary", _text_bytes(v.hex().upper())
    elif isinstance(v, dt.date):
        if not isinstance(v, dt.datetime):
            v = dt.datetime(v.year, v.month, v.day)
        since = (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)) - _EPOCH
        name, value = "date", (since // dt.timedelta(microseconds=1) + (1 << 63)).to_bytes(8, "big")
    elif isinstance(v, dict):
        name = _object_type(v)
        if name in ("minkey", "maxkey"):
            value = b""
        elif name == "objectid":
            value = _text_bytes(str(v["oid"]))
        else:
            keys = ((k, value_key(x)) for k, x in v.items())
            value = b"".join(b"\x01" + x[:1] + _text_bytes(k) + x[1:] for k, x in keys) + b"\x00"
    else:
        name, value = "array", b"".join(b"\x01" + value_key(x) for x in v) + b"\x00"
    return bytes([RANK[name]]) + value


def variant_order_key(v: Column) -> Column:
    """Key of a schemaless value; its objects compare field by field in the order of their names."""
    @F.udf("binary", useArrow=True)
    def key(value):
        return value_key(None if value is None else value.toPython())

    return key(v)
