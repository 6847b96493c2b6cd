"""JSON and schemaless-document column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Variant type names that hold a JSON number.
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only_document(json_col) -> Column:
    """The value of a JSON text, or null when the text is not exactly one valid JSON value.

    Inside brackets, text after the value breaks the syntax or adds an element.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), _col(json_col), F.lit("]")))
    return F.when(F.try_variant_get(whole, "$[1]", "variant").isNull(), F.try_variant_get(whole, "$[0]", "variant"))


def parse_integer_field(json_col, field: str) -> Column:
    """A top-level field of a JSON object text as a long when it is a JSON integer in range, else null.

    Null, invalid JSON, a non-object, a missing field, fractions, exponents,
    strings and out-of-range integers all give null.
    """
    value = F.try_variant_get(_only_document(json_col), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def conform_sql_table(json_col, field: str) -> tuple[Column, Column]:
    """The SQL-table cast policy for one field of a JSON object text: ``(as int, as text)``.

    Numbers narrow to int by dropping the fraction toward zero; strings (even
    numeric ones), booleans, objects, out-of-range numbers, missing fields and
    invalid JSON give null.  The text form is the field's JSON value as text.
    """
    doc = _only_document(json_col)
    value = F.try_variant_get(doc, f"$.{field}", "variant")
    vtype = F.schema_of_variant(value)
    numeric = vtype.isin(*_NUMERIC_TYPES) | vtype.startswith("DECIMAL")
    as_int = F.when(numeric, F.try_variant_get(value, "$", "double").try_cast("int"))
    as_text = F.when(doc.isNotNull(), F.get_json_object(_col(json_col), f"$.{field}"))
    return as_int, as_text


def schemaless_document(fields: dict[str, Column]) -> Column:
    """One variant document per row built from named columns; maps and structs become objects."""
    return F.to_variant_object(F.struct(*[c.alias(n) for n, c in fields.items()]))


def epoch_millis_to_iso(c) -> Column:
    """Epoch milliseconds as ISO-8601 UTC text, e.g. ``2015-08-06T07:32:30.062Z``."""
    ts = F.timestamp_millis(_col(c))
    return F.concat(F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts),
                                  "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))


def _plain(c: Column, kind: T.DataType, ref_fields: tuple[str, str]) -> Column:
    """A value as schemaless documents hold it, and everything inside it likewise."""
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_millis(c.cast("timestamp"))
    if isinstance(kind, T.DateType):
        return F.unix_date(c).cast("bigint") * 86_400_000
    if isinstance(kind, T.BinaryType):
        return F.lower(F.hex(c))
    if isinstance(kind, T.ArrayType):
        return F.transform(c, lambda x: _plain(x, kind.elementType, ref_fields))
    if isinstance(kind, T.MapType):
        return F.transform_values(c, lambda _, x: _plain(x, kind.valueType, ref_fields))
    if isinstance(kind, T.StructType):
        if sorted(kind.names) == sorted(ref_fields):
            value = F.create_map(*[x for n in kind.names for x in (F.lit(n), c[n].cast("string"))])
        else:
            value = F.struct(*[_plain(c[f.name], f.dataType, ref_fields).alias(f.name) for f in kind.fields])
        return F.when(c.isNotNull(), value)
    return c


def normalize_schemaless(df, ref_fields: tuple[str, str] = ("ref", "id")) -> Column:
    """One schemaless (variant) document per row built from every column.

    Timestamps and dates become epoch milliseconds, binary values their hex
    text, and reference structs (exactly the fields ``ref`` and ``id``) maps, at
    every depth; everything else keeps its value.
    """
    return schemaless_document({f.name: _plain(F.col(f"`{f.name}`"), f.dataType, ref_fields) for f in df.schema.fields})
