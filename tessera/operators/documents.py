"""Document-shaped operators: grouping into lists, keyed pairs, projections, path access, views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def group_lists(df: DataFrame, key: Column, value: str, key_name: str = "_id",
                list_name: str = "values") -> DataFrame:
    """One row per key with the sorted list of ``value`` (repeats kept); a null key is one group."""
    return df.groupBy(key.alias(key_name)).agg(F.array_sort(F.collect_list(value)).alias(list_name))


def keyed_documents(df: DataFrame, key_path: str = "_id", key_name: str = "key",
                    doc_name: str = "document") -> DataFrame:
    """``(key, document)`` pairs: the value at a dotted path (null when absent) and the whole row."""
    return df.select(extract_path(key_path).alias(key_name), F.struct(*[F.col(f"`{c}`") for c in df.columns])
                     .alias(doc_name))


def extract_path(path: str) -> Column:
    """Value at a dotted path; numeric steps index arrays from 0.  Any miss gives null, never an error."""
    steps = path.split(".")
    cur = F.col(f"`{steps[0]}`")
    for s in steps[1:]:
        if s.isdigit():
            cur = F.get(cur, int(s))
        else:
            cur = cur.getField(s)
    return cur


def collection_view(spark: SparkSession, name: str, df: DataFrame, columns: list[str] | None = None,
                    where: Column | None = None) -> str:
    """Register ``df`` as a SQL view with a standing filter ANDed into every query over it."""
    v = df.where(where) if where is not None else df
    if columns:
        v = v.select(*columns)
    v.createOrReplaceTempView(name)
    return name


def count_documents(df: DataFrame, **standing: Column) -> DataFrame:
    """One row: ``total`` rows and, for each named standing filter, the rows passing it."""
    return df.agg(F.count(F.lit(1)).alias("total"),
                  *[F.count_if(cond).alias(name) for name, cond in standing.items()])


def _path_tree(paths: list[str]) -> dict:
    tree: dict = {}
    for p in paths:
        node = tree
        for s in p.split("."):
            node = node.setdefault(s, {})
    return tree


def _type_of(parent: T.StructType, name: str) -> T.DataType | None:
    return next((f.dataType for f in parent if f.name.lower() == name.lower()), None)


def _build(col: Column, dtype: T.DataType, node: dict) -> Column:
    if not node:
        return col
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: _build(x, dtype.elementType, node))
    fields = [_build(col.getField(name), _type_of(dtype, name), sub).alias(name) for name, sub in node.items()]
    return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def _without(col: Column, dtype: T.DataType | None, path: str) -> Column:
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: _without(x, dtype.elementType, path))
    name, _, rest = path.partition(".")
    inner = _type_of(dtype, name) if isinstance(dtype, T.StructType) else None
    if inner is None:
        return col
    return col.withField(name, _without(col.getField(name), inner, rest)) if rest else col.dropFields(name)


def project_fields(df: DataFrame, include: list[str] | None = None, exclude: list[str] | None = None) -> DataFrame:
    """Keep (``include``) or drop (``exclude``) top-level fields and nested subfields by dotted path.

    A path leads through arrays to the subfield of every element.  A kept
    subfield keeps its parent's null: a null parent stays null rather than
    becoming a struct of nulls.
    """
    if include:
        tree = _path_tree(include)
        cols = [_build(F.col(f"`{name}`"), _type_of(df.schema, name), sub).alias(name) for name, sub in tree.items()]
        df = df.select(*cols)
    for path in exclude or []:
        head, _, rest = path.partition(".")
        if not rest:
            df = df.drop(head)
        else:
            df = df.withColumn(head, _without(F.col(f"`{head}`"), _type_of(df.schema, head), rest))
    return df


def check_mapping(mapping: dict[str, str]) -> None:
    """Reject mappings that cannot be reversed.

    Two names lifted from one source path, a path that is both a leaf and a
    parent of another path, or names differing only in case (Spark column
    names are case-insensitive) make the write side ambiguous.
    """
    lowered = [n.lower() for n in mapping]
    if len(set(lowered)) != len(lowered):
        raise ValueError("column names in a mapping must differ beyond case")
    sources = list(mapping.values())
    if len(set(sources)) != len(sources):
        raise ValueError("two columns are mapped from the same source path")
    for a in sources:
        for b in sources:
            if a != b and b.startswith(a + "."):
                raise ValueError(f"source path {a!r} is both a value and the parent of {b!r}")


def map_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Read side of a column mapping: each new name takes the value at its dotted source path."""
    check_mapping(mapping)
    return df.select(*[extract_path(src).alias(name) for name, src in mapping.items()])


def unmap_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Write side of a column mapping: flat columns go back under their full nested paths.

    A rebuilt struct whose fields are all null is written as null.
    """
    check_mapping(mapping)
    tree: dict = {}
    for name, src in mapping.items():
        node = tree
        steps = src.split(".")
        for s in steps[:-1]:
            node = node.setdefault(s, {})
        node[steps[-1]] = name

    def build(node) -> Column:
        fields = [(build(v) if isinstance(v, dict) else F.col(f"`{v}`")).alias(k) for k, v in node.items()]
        s = F.struct(*fields)
        return F.when(F.coalesce(*[F.col(f"`{c}`").isNotNull() for c in _leaves(node)]), s)

    return df.select(*[(build(v) if isinstance(v, dict) else F.col(f"`{v}`")).alias(k) for k, v in tree.items()])


def _leaves(node: dict) -> list[str]:
    out = []
    for v in node.values():
        out.extend(_leaves(v) if isinstance(v, dict) else [v])
    return out


def hoist_map(df: DataFrame, map_col: str, keys: list[str]) -> DataFrame:
    """Lift the entries of a map column to top-level fields (null when the key or map is absent)."""
    others = [F.col(f"`{c}`") for c in df.columns if c != map_col]
    return df.select(*others, *[F.try_element_at(F.col(map_col), F.lit(k)).alias(k) for k in keys])


def wrap_as_tuples(c: Column, field: str) -> Column:
    """Every array element wrapped as a one-field struct; order, repeats and a null list kept."""
    return F.transform(c, lambda x: F.struct(x.alias(field)))


def unwrap_single_field(c: Column, field: str) -> Column:
    """Array of one-field structs back to an array of the bare values (the inverse of wrapping)."""
    return F.transform(c, lambda x: x.getField(field))


def array_member_join(left: DataFrame, array_col: str, right: DataFrame, key: str,
                      member_name: str = "_member") -> DataFrame:
    """Rows of ``left`` joined to the rows of ``right`` whose ``key`` is a member of ``left[array_col]``.

    The array is exploded (each distinct member once) and joined on equality,
    so the join is a plain shuffle or broadcast join, never a nested loop.
    """
    exploded = left.withColumn(member_name, F.explode(F.array_distinct(F.col(array_col))))
    return exploded.join(right, exploded[member_name] == right[key]).drop(member_name)
