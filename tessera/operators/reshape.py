"""Rewrite the schema of nested documents: keep some fields and rename them, at any depth.

Paths are dotted field names.  Lists and map values are passed through, so
``entities.hashtags.text`` names the text of every hashtag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rename_rules(renames: dict[str, str]) -> dict[tuple[str, ...], str]:
    """New name of every field that the rules ``old path -> new path`` touch, by its old path.

    A rule also renames the fields on the way, so both paths have the same depth.

    Raises:
        ValueError: A rule joins paths of unequal depth, or two rules give one
            field different names or one name different fields.
    """
    names: dict[tuple[str, ...], str] = {}
    for old, new in renames.items():
        source, target = tuple(old.split(".")), new.split(".")
        if len(source) != len(target):
            raise ValueError(f"{old!r} and {new!r} differ in depth")
        for i, name in enumerate(target, 1):
            if names.setdefault(source[:i], name) != name:
                raise ValueError(f"{'.'.join(source[:i])!r} is renamed to both {names[source[:i]]!r} and {name!r}")
    sources: dict[tuple, tuple] = {}
    for path, name in names.items():
        if sources.setdefault((path[:-1], name.lower()), path) != path:
            raise ValueError(f"{name!r} has two sources, {'.'.join(sources[path[:-1], name.lower()])!r} and {'.'.join(path)!r}")
    return names


def _fields(kind: T.StructType, path: tuple[str, ...], kept: dict | None, names: dict[tuple[str, ...], str]) -> list[tuple[T.StructField, str, dict | None]]:
    """Kept fields of a struct with their new names and what is kept below them (None: everything)."""
    missing = [f for f in kept or () if f not in kind.names]
    missing += [p[-1] for p in names if p[:-1] == path and p[-1] not in kind.names]
    if missing:
        raise ValueError(f"no field {'.'.join((*path, missing[0]))!r}")
    found = [(f, names.get((*path, f.name), f.name), kept[f.name] if kept else None) for f in kind.fields if not kept or f.name in kept]
    taken = [name.lower() for _, name, _ in found]
    for name in taken:
        if taken.count(name) > 1:
            raise ValueError(f"{name!r} has two sources below {'.'.join(path) or 'the top'!r}")
    return found


def _rewritten(v: Column, kind: T.DataType, path: tuple[str, ...], kept: dict | None, names: dict[tuple[str, ...], str]) -> Column:
    if not kept and not any(len(p) > len(path) and p[:len(path)] == path for p in names):
        return v
    if isinstance(kind, T.ArrayType):
        return F.transform(v, lambda e: _rewritten(e, kind.elementType, path, kept, names))
    if isinstance(kind, T.MapType):
        return F.transform_values(v, lambda _, e: _rewritten(e, kind.valueType, path, kept, names))
    if not isinstance(kind, T.StructType):
        raise ValueError(f"{'.'.join(path)!r} has no fields")
    fields = [_rewritten(v[f.name], f.dataType, (*path, f.name), below, names).alias(name) for f, name, below in _fields(kind, path, kept, names)]
    return F.when(v.isNotNull(), F.struct(*fields))


def renamed_extract(df: DataFrame, renames: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Documents with only the fields in ``keep`` (default: all), renamed by path.

    Keeping a field keeps everything in it.  Values, nulls and the order of
    lists stay.  :func:`reversed_rules` undoes the renaming.

    Raises:
        ValueError: A path does not exist, or the rules conflict (see :func:`rename_rules`).
    """
    names = rename_rules(renames)
    kept: dict = {}
    for path in sorted(keep or [], key=lambda p: p.count(".")):
        node, (*around, leaf) = kept, path.split(".")
        for part in around:
            node = node.setdefault(part, {})
            if node is None:
                break  # kept whole
        else:
            node[leaf] = None
    names = {p: n for p, n in names.items() if not kept or _is_kept(p, kept)}
    return df.select(*[_rewritten(F.col(f"`{f.name}`"), f.dataType, (f.name,), below, names).alias(name)
                       for f, name, below in _fields(df.schema, (), kept or None, names)])


def _is_kept(path: tuple[str, ...], kept: dict | None) -> bool:
    for part in path:
        if not kept:
            return True
        if part not in kept:
            return False
        kept = kept[part]
    return True


def reversed_rules(renames: dict[str, str]) -> dict[str, str]:
    """Rules that give every renamed field its old name back."""
    names = rename_rules(renames)
    return {".".join(names[path[:i]] for i in range(1, len(path) + 1)): ".".join(path) for path in names}
