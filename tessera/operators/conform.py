"""Reading loosely typed values into declared types under two cast policies.

* Parsed policy (per field): every value is read from its text; a value that
  does not parse becomes null on its own and the rest of the row is kept.
  Numbers with a fraction do not fit an integral type.
* SQL-table policy (per column): numbers narrow to the declared type by
  dropping the fraction, text never becomes a number, and a value that
  cannot be converted nulls the whole top-level column value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integral text: an optional sign, then ASCII digits only.
INTEGRAL_TEXT = r"^[+-]?[0-9]+\z"
# Decimal text: an optional sign, digits with an optional fraction, an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integral(c, type_name: str) -> Column:
    """Untrimmed text to an integral type; anything but sign-and-digits within range gives null."""
    t = _col(c).cast("string")
    return F.when(t.rlike(INTEGRAL_TEXT), t.try_cast(type_name))


def parse_fractional(c, type_name: str = "double") -> Column:
    t = _col(c).cast("string")
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(type_name))


def _parsed(c: Column, source: T.DataType | None, target: T.DataType) -> Column:
    """A value read from its text, and everything inside it likewise."""
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            return F.lit(None).cast(target)
        inner = [_parsed(c[f.name], source[f.name].dataType, f.dataType) if f.name in source.names else F.lit(None).cast(f.dataType) for f in target.fields]
        return F.when(c.isNotNull(), F.struct(*[x.alias(n) for x, n in zip(inner, target.names, strict=True)]))
    if isinstance(target, T.ArrayType):
        return F.transform(c, lambda x: _parsed(x, source.elementType, target.elementType)) if isinstance(source, T.ArrayType) else F.lit(None).cast(target)
    if isinstance(target, T.MapType):
        return F.transform_values(c, lambda _, x: _parsed(x, source.valueType, target.valueType)) if isinstance(source, T.MapType) else F.lit(None).cast(target)
    if isinstance(target, T.IntegralType):
        return parse_integral(c, target.simpleString())
    if isinstance(target, T.NumericType):
        return parse_fractional(c, target.simpleString())
    if isinstance(target, T.StringType):
        return c.cast("string")
    if isinstance(target, T.BooleanType):
        t = F.lower(c.cast("string"))
        return F.when(t == "true", True).when(t == "false", False)
    if isinstance(target, T.TimestampType):
        return F.try_to_timestamp(c.cast("string"))
    return c.try_cast(target)


def conform_parsed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` under the parsed policy, at every depth; missing fields read as null."""
    return df.select(*[(_parsed(F.col(f"`{f.name}`"), df.schema[f.name].dataType, f.dataType) if f.name in df.columns
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def _narrowed_variant(src: Column, target: T.DataType) -> tuple[Column, Column]:
    """The SQL-table policy for a schemaless value, whose own type decides what it can become."""
    kind = F.schema_of_variant(src)
    missing = src.isNull() | (kind == "VOID")
    if isinstance(target, (T.MapType, T.ArrayType)):
        inside = F.try_variant_get(src, "$", "map<string,variant>" if isinstance(target, T.MapType) else "array<variant>")
        source = T.MapType(T.StringType(), T.VariantType()) if isinstance(target, T.MapType) else T.ArrayType(T.VariantType())
        value, failed = _narrowed(inside, source, target)
        return value, ~missing & (inside.isNull() | failed)
    if isinstance(target, T.StructType):
        raise ValueError("schemaless values are read into maps, lists and plain values")
    if isinstance(target, T.StringType):
        value = F.try_variant_get(src, "$", "string")
    elif isinstance(target, T.NumericType):
        number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        exact = F.when(kind == "BIGINT", F.try_variant_get(src, "$", "bigint").try_cast(target))
        value = F.when(number, F.coalesce(exact, F.try_variant_get(src, "$", "double").try_cast(target)))
    else:
        value = F.try_variant_get(src, "$", target.simpleString())
    return value, ~missing & value.isNull()


def _narrowed(src: Column, source: T.DataType, target: T.DataType) -> tuple[Column, Column]:
    """A value under the SQL-table policy, and whether it or anything inside it could not be converted."""
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        parts = {f.name: _narrowed(src.getField(f.name), source[f.name].dataType, f.dataType) if f.name in source.names
                 else (F.lit(None).cast(f.dataType), F.lit(False)) for f in target.fields}
        value = F.when(src.isNotNull(), F.struct(*[v.alias(n) for n, (v, _) in parts.items()]))
        return value, reduce(Column.__or__, [bad for _, bad in parts.values()], F.lit(False))
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        def member(i: int):
            return lambda x: _narrowed(x, source.elementType, target.elementType)[i]
        return F.transform(src, member(0)), F.coalesce(F.exists(src, member(1)), F.lit(False))
    if isinstance(source, T.MapType) and isinstance(target, T.MapType):
        def entry(i: int):
            return lambda _, x: _narrowed(x, source.valueType, target.valueType)[i]
        failures = F.map_values(F.transform_values(src, entry(1)))
        return F.transform_values(src, entry(0)), F.coalesce(F.exists(failures, lambda bad: bad), F.lit(False))
    if isinstance(source, T.VariantType):
        return _narrowed_variant(src, target)
    if isinstance(target, T.StringType):
        return src.cast("string"), F.lit(False)
    fits = isinstance(source, T.NumericType) or not isinstance(target, T.NumericType)
    value = src.try_cast(target) if fits else F.lit(None).cast(target)
    return value, src.isNotNull() & value.isNull()


def conform_sql_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` under the SQL-table policy.

    Numeric sources narrow toward zero (out of range gives null); text sources
    into numeric columns give null; anything converts to text.  The same holds
    inside structs, arrays, maps and schemaless values, where one failure makes the
    whole column value null.
    """
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        value, failed = _narrowed(F.col(f"`{f.name}`"), df.schema[f.name].dataType, f.dataType)
        cols.append(F.when(~failed, value).alias(f.name))
    return df.select(*cols)
