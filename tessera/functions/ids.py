"""Object ids, document references, binary values and bound sentinels as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An object id: exactly 24 hexadecimal digits, either case.
OBJECT_ID_TEXT = r"^[0-9a-fA-F]{24}\z"
# Type code an object id carries when tagged.
OBJECT_ID_TYPE = 8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_object_id(c) -> Column:
    return _col(c).rlike(OBJECT_ID_TEXT)


def normalize_object_id(c) -> Column:
    """Lowercase id when the text is exactly 24 hex digits, else null."""
    return F.when(is_object_id(c), F.lower(_col(c)))


def object_id_from_bytes(c) -> Column:
    """A 12-byte binary id as 24 lowercase hex digits; other lengths give null."""
    return F.when(F.octet_length(_col(c)) == 12, F.lower(F.hex(_col(c))))


def tagged_object_id(c) -> Column:
    """``struct(oid, bsontype=8)`` for a valid id, null otherwise."""
    oid = normalize_object_id(c)
    return F.when(oid.isNotNull(), F.struct(oid.alias("oid"), F.lit(OBJECT_ID_TYPE).alias("bsontype")))


def object_id_seconds(c) -> Column:
    """Creation second of an object id: its first 8 hex digits as an unsigned number; null if invalid."""
    return F.when(is_object_id(c), F.conv(F.substring(_col(c), 1, 8), 16, 10).cast("bigint"))


def object_id_time(c) -> Column:
    return F.timestamp_seconds(object_id_seconds(c))


def document_ref(collection: str, id_col) -> Column:
    """``struct(ref, id)`` naming a document of another collection; a null id fails the job."""
    idc = _col(id_col)
    return F.when(idc.isNull(), F.raise_error(F.lit(f"document reference into {collection} without an id"))) \
        .otherwise(F.struct(F.lit(collection).alias("ref"), idc.cast("string").alias("id")))


def to_binary(c) -> Column:
    """UTF-8 bytes of a text column (binary input is passed through)."""
    return F.encode(_col(c), "UTF-8")


def document_ref_from_map(map_col) -> Column:
    """A reference built from a map holding both ``$ref`` and ``$id``; a map missing either fails the job."""
    m = _col(map_col)
    ref = F.try_element_at(m, F.lit("$ref"))
    ident = F.try_element_at(m, F.lit("$id"))
    return F.when(m.isNull(), F.lit(None)).when(
        ref.isNull() | ident.isNull(), F.raise_error(F.lit("a document reference needs both $ref and $id"))
    ).otherwise(F.struct(ref.cast("string").alias("ref"), ident.cast("string").alias("id")))


def min_key() -> Column:
    """The lowest key value: sorts before every other value in the mixed-type order."""
    return F.to_variant_object(F.struct(F.lit(1).alias("$minKey")))


def max_key() -> Column:
    """The highest key value: sorts after every other value in the mixed-type order."""
    return F.to_variant_object(F.struct(F.lit(1).alias("$maxKey")))
