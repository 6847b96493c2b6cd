"""Minimal codec for length-prefixed binary documents (the BSON layout).

A document is a little-endian int32 total length, a list of elements and a
0 byte.  An element is a type byte, a NUL-terminated name and a value.
Covered types: double, string, document, array, binary, object id, boolean,
UTC datetime (milliseconds), null, int32, timestamp, int64, min and max key.
Symbols (as text), regular expressions (``pattern`` and ``flags``), code
(``code`` and, if present, ``scope``), document references (``ref`` and ``id``),
timestamps (``t`` and ``i``) and binaries with a subtype are written from
:class:`Typed` values.  Read only: 128-bit decimals (as their 16 bytes) and
undefined (None).  Values are plain Python objects; object ids decode to their
24-digit lowercase hex text.
"""

from __future__ import annotations

import datetime as dt
import re
import struct

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_I32 = struct.Struct("<i")
_I64 = struct.Struct("<q")
_U64 = struct.Struct("<Q")
_F64 = struct.Struct("<d")

_HEX_ID = re.compile("[0-9a-fA-F]{24}")

# Element type codes.
DOUBLE, STRING, DOCUMENT, ARRAY, BINARY = 0x01, 0x02, 0x03, 0x04, 0x05
OBJECT_ID, BOOLEAN, DATETIME, NULL = 0x07, 0x08, 0x09, 0x0A
INT32, TIMESTAMP, INT64 = 0x10, 0x11, 0x12
MIN_KEY, MAX_KEY = 0xFF, 0x7F
UNDEFINED, REGEX, POINTER, CODE, SYMBOL, SCOPED_CODE, DECIMAL128 = 0x06, 0x0B, 0x0C, 0x0D, 0x0E, 0x0F, 0x13


class ObjectId(str):
    """Hex text that encodes as a 12-byte object id."""


class Binary(bytes):
    """Bytes with a subtype other than 0."""

    subtype = 0


class Typed:
    """A plain value to be stored under a type of its own, see :data:`TYPED`."""

    __slots__ = ("kind", "value")

    def __init__(self, kind: str, value):
        if kind not in TYPED:
            raise ValueError(f"unknown value type {kind!r}")
        self.kind, self.value = kind, value


class MinKey:
    pass


class MaxKey:
    pass


_NAMES: dict[str, bytes] = {}


def _cstring(name: str) -> bytes:
    b = _NAMES.get(name)
    if b is None:
        raw = name.encode("utf-8")
        if b"\x00" in raw:
            raise ValueError(f"field name {name!r} contains a NUL byte")
        b = raw + b"\x00"
        if len(_NAMES) < 10_000:
            _NAMES[name] = b
    return b


def _put_none(buf: bytearray, key: bytes, v) -> None:
    buf.append(NULL)
    buf += key


def _put_bool(buf: bytearray, key: bytes, v) -> None:
    buf.append(BOOLEAN)
    buf += key
    buf.append(1 if v else 0)


def _put_int(buf: bytearray, key: bytes, v) -> None:
    if -(2 ** 31) <= v < 2 ** 31:
        buf.append(INT32)
        buf += key
        buf += _I32.pack(v)
    else:
        buf.append(INT64)
        buf += key
        buf += _I64.pack(v)


def _put_float(buf: bytearray, key: bytes, v) -> None:
    buf.append(DOUBLE)
    buf += key
    buf += _F64.pack(v)


def _put_oid(buf: bytearray, key: bytes, v) -> None:
    buf.append(OBJECT_ID)
    buf += key
    buf += bytes.fromhex(v)


def _put_str(buf: bytearray, key: bytes, v) -> None:
    b = v.encode("utf-8")
    buf.append(STRING)
    buf += key
    buf += _I32.pack(len(b) + 1)
    buf += b
    buf.append(0)


def _put_bytes(buf: bytearray, key: bytes, v) -> None:
    b = bytes(v)
    buf.append(BINARY)
    buf += key
    buf += _I32.pack(len(b))
    buf.append(0)
    buf += b


def _put_datetime(buf: bytearray, key: bytes, v) -> None:
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    buf.append(DATETIME)
    buf += key
    buf += _I64.pack((v - _EPOCH) // dt.timedelta(milliseconds=1))


def _put_date(buf: bytearray, key: bytes, v) -> None:
    _put_datetime(buf, key, dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc))


def _put_doc(buf: bytearray, key: bytes, v) -> None:
    buf.append(DOCUMENT)
    buf += key
    _write_doc(buf, v.items())


def _put_list(buf: bytearray, key: bytes, v) -> None:
    buf.append(ARRAY)
    buf += key
    _write_doc(buf, ((str(i), x) for i, x in enumerate(v)))


def _put_min(buf: bytearray, key: bytes, v) -> None:
    buf.append(MIN_KEY)
    buf += key


def _put_max(buf: bytearray, key: bytes, v) -> None:
    buf.append(MAX_KEY)
    buf += key


def _text_of(text: str) -> bytes:
    raw = text.encode("utf-8")
    return _I32.pack(len(raw) + 1) + raw + b"\x00"


def _reference(v: dict) -> tuple[int, bytes]:
    if _HEX_ID.fullmatch(v["id"] or ""):
        return POINTER, _text_of(v["ref"]) + bytes.fromhex(v["id"])
    return DOCUMENT, encode({"$ref": v["ref"], "$id": v["id"]})


def _scoped_code(v: dict) -> tuple[int, bytes]:
    if v.get("scope") is None:
        return CODE, _text_of(v["code"])
    body = _text_of(v["code"]) + encode(v["scope"])
    return SCOPED_CODE, _I32.pack(len(body) + 4) + body


#: Type code and bytes of each special value. A reference to an id that is no object id is stored as a document.
TYPED = {
    "timestamp": lambda v: (TIMESTAMP, _U64.pack(v["t"] << 32 | v["i"])),
    "binary": lambda v: (BINARY, _I32.pack(len(v["data"])) + bytes([v["subtype"]]) + v["data"]),
    "regex": lambda v: (REGEX, _cstring(v["pattern"]) + _cstring(v["flags"])),
    "symbol": lambda v: (SYMBOL, _text_of(v)),
    "reference": _reference,
    "code": _scoped_code,
    "objectid": lambda v: (OBJECT_ID, bytes.fromhex(v)) if _HEX_ID.fullmatch(v) else (STRING, _text_of(v)),
}


def _put_typed(buf: bytearray, key: bytes, v: Typed) -> None:
    if v.value is None:
        return _put_none(buf, key, None)
    code, data = TYPED[v.kind](v.value)
    buf.append(code)
    buf += key
    buf += data


_PUT = {
    type(None): _put_none, bool: _put_bool, int: _put_int, float: _put_float, ObjectId: _put_oid,
    str: _put_str, bytes: _put_bytes, bytearray: _put_bytes, memoryview: _put_bytes,
    dt.datetime: _put_datetime, dt.date: _put_date, dict: _put_doc, list: _put_list, tuple: _put_list,
    MinKey: _put_min, MaxKey: _put_max, Typed: _put_typed,
}
# Checked in this order for subclasses of the types above.
_FALLBACK = [(bool, _put_bool), (int, _put_int), (float, _put_float), (ObjectId, _put_oid), (str, _put_str),
             ((bytes, bytearray, memoryview), _put_bytes), (dt.datetime, _put_datetime), (dt.date, _put_date),
             (dict, _put_doc), ((list, tuple), _put_list)]


def _put(buf: bytearray, name: str, v) -> None:
    f = _PUT.get(type(v))
    if f is None:
        for types, g in _FALLBACK:
            if isinstance(v, types):
                f = g
                break
        else:
            raise TypeError(f"cannot encode {type(v).__name__} field {name!r}")
    f(buf, _cstring(name), v)


def _write_doc(buf: bytearray, items) -> None:
    start = len(buf)
    buf += b"\x00\x00\x00\x00"
    for k, v in items:
        _put(buf, str(k), v)
    buf.append(0)
    _I32.pack_into(buf, start, len(buf) - start)


def encode(doc: dict) -> bytes:
    buf = bytearray()
    _write_doc(buf, doc.items())
    return bytes(buf)


def _read_cstring(buf: bytes, pos: int) -> tuple[str, int]:
    end = buf.index(b"\x00", pos)
    return buf[pos:end].decode("utf-8"), end + 1


def _read_text(buf: bytes, pos: int) -> tuple[str, int]:
    n = _I32.unpack_from(buf, pos)[0]
    return buf[pos + 4:pos + 4 + n - 1].decode("utf-8"), pos + 4 + n


def _decode_body(buf: bytes, pos: int, end: int, as_list: bool):
    out_d: dict = {}
    out_l: list = []
    while pos < end - 1:
        t = buf[pos]
        name, pos = _read_cstring(buf, pos + 1)
        if t == DOUBLE:
            v = _F64.unpack_from(buf, pos)[0]
            pos += 8
        elif t == STRING:
            n = _I32.unpack_from(buf, pos)[0]
            v = buf[pos + 4:pos + 4 + n - 1].decode("utf-8")
            pos += 4 + n
        elif t in (DOCUMENT, ARRAY):
            n = _I32.unpack_from(buf, pos)[0]
            v = _decode_body(buf, pos + 4, pos + n, t == ARRAY)
            pos += n
        elif t == BINARY:
            n = _I32.unpack_from(buf, pos)[0]
            v = bytes(buf[pos + 5:pos + 5 + n])
            if buf[pos + 4]:
                v = Binary(v)
                v.subtype = buf[pos + 4]
            pos += 5 + n
        elif t == OBJECT_ID:
            v = bytes(buf[pos:pos + 12]).hex()
            pos += 12
        elif t == BOOLEAN:
            v = buf[pos] != 0
            pos += 1
        elif t == DATETIME:
            v = _EPOCH + dt.timedelta(milliseconds=_I64.unpack_from(buf, pos)[0])
            pos += 8
        elif t in (SYMBOL, CODE, POINTER):
            v, pos = _read_text(buf, pos)
            if t == CODE:
                v = {"code": v}
            elif t == POINTER:
                v = {"ref": v, "id": bytes(buf[pos:pos + 12]).hex()}
                pos += 12
        elif t == REGEX:
            pattern, pos = _read_cstring(buf, pos)
            flags, pos = _read_cstring(buf, pos)
            v = {"pattern": pattern, "flags": flags}
        elif t == SCOPED_CODE:
            n = _I32.unpack_from(buf, pos)[0]
            code, scope = _read_text(buf, pos + 4)
            v = {"code": code, "scope": _decode_body(buf, scope + 4, pos + n, False)}
            pos += n
        elif t == DECIMAL128:
            v = bytes(buf[pos:pos + 16])
            pos += 16
        elif t in (NULL, UNDEFINED, MIN_KEY, MAX_KEY):
            v = None
        elif t == INT32:
            v = _I32.unpack_from(buf, pos)[0]
            pos += 4
        elif t == TIMESTAMP:
            raw = _U64.unpack_from(buf, pos)[0]
            v = {"t": raw >> 32, "i": raw & 0xFFFFFFFF}
            pos += 8
        elif t == INT64:
            v = _I64.unpack_from(buf, pos)[0]
            pos += 8
        else:
            raise ValueError(f"unsupported element type 0x{t:02x} in field {name!r}")
        if as_list:
            out_l.append(v)
        else:
            out_d[name] = v
    return out_l if as_list else out_d


def decode(buf: bytes) -> dict:
    n = _I32.unpack_from(buf, 0)[0]
    if n != len(buf) or buf[-1] != 0:
        raise ValueError("document length does not match its bytes")
    return _decode_body(buf, 4, n, False)


def iter_documents(stream, limit: int | None = None):
    """Documents read one by one from a binary stream, stopping after ``limit`` bytes when given."""
    used = 0
    while limit is None or used < limit:
        head = stream.read(4)
        if not head:
            return
        if len(head) < 4:
            raise ValueError("truncated document length")
        n = _I32.unpack(head)[0]
        if n < 5:
            raise ValueError(f"invalid document length {n}")
        rest = stream.read(n - 4)
        if len(rest) != n - 4:
            raise ValueError("truncated document")
        used += n
        yield head + rest
