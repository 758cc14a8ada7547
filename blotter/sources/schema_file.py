"""Read table declarations from a SQL schema file.

The file alone then says what a table's columns, types, text lengths and keys are;
nothing about the tables is in code. Understood are CREATE TABLE with column and
table constraints, and ALTER TABLE ... ADD with keys. Anything else is an error,
as a rule that is skipped would let wrong rows in.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from blotter.catalog import Catalog, Column, ForeignKey, Table

# SQL types without their lengths, and the Spark types that hold the same values.
TYPES = {
    "smallint": "smallint", "integer": "int", "int": "int", "bigint": "bigint", "real": "float", "double precision": "double",
    "numeric": "decimal(38,18)", "decimal": "decimal(38,18)", "boolean": "boolean", "date": "date", "text": "string",
    "timestamp": "timestamp_ntz", "timestamp without time zone": "timestamp_ntz",
    "character varying": "string", "varchar": "string", "character": "string", "char": "string",
}
FIXED = ("character", "char")

NAME = r'(?:\w+\.)?"?(\w+)"?'
NAMES = r'\(\s*([\w",\s]+?)\s*\)'
ON_DELETE = r"(?:\s+on\s+delete\s+(cascade|restrict|no\s+action))?"
CREATE = re.compile(rf"create\s+table\s+(?:if\s+not\s+exists\s+)?{NAME}\s*\((.*)\)", re.I | re.S)
ALTER = re.compile(rf"alter\s+table\s+(?:only\s+)?{NAME}\s+add\s+(.*)", re.I | re.S)
PRIMARY = re.compile(rf"(?:constraint\s+\S+\s+)?primary\s+key\s*{NAMES}", re.I)
FOREIGN = re.compile(rf"(?:constraint\s+\S+\s+)?foreign\s+key\s*{NAMES}\s*references\s+{NAME}\s*{NAMES}{ON_DELETE}", re.I)
KINDS = "|".join(re.sub(" ", r"\\s+", t) for t in sorted(TYPES, key=len, reverse=True))
COLUMN = re.compile(rf'"?(\w+)"?\s+({KINDS})(?:\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?(?![\w(])\s*(.*)', re.I | re.S)
RULE = re.compile(rf"(not\s+null)|(null)|(primary\s+key)|default\s+(null|-?\d+|'[^']*')|references\s+{NAME}\s*{NAMES}{ON_DELETE}", re.I)


def _names(text: str) -> tuple[str, ...]:
    return tuple(n.strip().strip('"').lower() for n in text.split(","))


def _column(item: str, table: str) -> tuple[Column, bool, object, list[ForeignKey]]:
    """The column, whether it is the primary key, its default, and its references."""
    if not (match := COLUMN.fullmatch(item)):
        raise ValueError(f"table {table}: can't understand {item!r}")
    name, kind, length, scale, rest = match.groups()
    name, kind = name.lower(), re.sub(r"\s+", " ", kind.lower())
    type_, nullable, primary, default, links = TYPES[kind], True, False, None, []
    if kind in ("numeric", "decimal") and length:
        type_, length = f"decimal({length},{scale or 0})", None
    elif kind in FIXED:
        length = length or 1
    elif scale or (length and type_ != "string") or (length and kind == "text"):
        raise ValueError(f"table {table}: {kind} takes no such length in {item!r}")
    while rest:
        if not (rule := RULE.match(rest)):
            raise ValueError(f"table {table}: can't understand {rest!r} of column {name}")
        if rule[1] or rule[3]:
            nullable, primary = False, primary or bool(rule[3])
        elif rule[4]:
            default = None if rule[4].lower() == "null" else rule[4].strip("'")
        elif rule[5]:
            links.append(ForeignKey(table, name, rule[5].lower(), *_names(rule[6]), cascade=(rule[7] or "").lower() == "cascade"))
        rest = rest[rule.end():].strip()
    return Column(name, type_, nullable, int(length) if length else None, kind in FIXED), primary, default, links


def _items(body: str) -> list[str]:
    """Parts between commas that are in no parentheses or quotes."""
    return [part.strip() for part in re.findall(r"(?:[^,()']|'[^']*'|\([^()]*\))+", body)]


def parse_schema(text: str) -> Catalog:
    """The tables and keys that a schema file declares, with names in lower case."""
    text = re.sub(r"--[^\n]*|/\*.*?\*/", " ", text, flags=re.S)
    columns: dict[str, list[Column]] = {}
    primary: dict[str, tuple[str, ...]] = {}
    defaults: dict[str, dict] = {}
    links: list[ForeignKey] = []

    def constraint(item: str, table: str) -> bool:
        if match := PRIMARY.fullmatch(item):
            if primary.setdefault(table, _names(match[1])) != _names(match[1]):
                raise ValueError(f"table {table} has two primary keys")
        elif match := FOREIGN.fullmatch(item):
            children, parents = _names(match[1]), _names(match[3])
            if len(children) != 1 or len(parents) != 1:
                raise ValueError(f"table {table}: only references of one column can be checked, not {item!r}")
            links.append(ForeignKey(table, *children, match[2].lower(), *parents, cascade=(match[4] or "").lower() == "cascade"))
        return bool(match)

    for statement in filter(None, map(str.strip, text.split(";"))):
        if match := CREATE.fullmatch(statement):
            table = match[1].lower()
            if table in columns:
                raise ValueError(f"table {table} is declared twice")
            columns[table], defaults[table] = [], {}
            for item in _items(match[2]):
                if constraint(item, table):
                    continue
                column, is_key, default, own = _column(item, table)
                columns[table].append(column)
                links += own
                if is_key:
                    constraint(f"primary key ({column.name})", table)
                if default is not None:
                    defaults[table][column.name] = default
        elif not ((match := ALTER.fullmatch(statement)) and constraint(match[2].strip(), match[1].lower())):
            raise ValueError(f"can't understand {statement!r}")

    tables = []
    for name, found in columns.items():
        known = {c.name for c in found}
        key = primary.get(name, ())
        if len(known) < len(found) or not key or not {*key, *(fk.child_column for fk in links if fk.child == name)} <= known:
            raise ValueError(f"table {name} repeats a column, has no primary key or has a key on a column that it lacks")
        tables.append(Table(name, tuple(Column(c.name, c.type, c.nullable and c.name not in key, c.length, c.fixed) for c in found),
                            key, defaults=defaults[name]))
    if strays := ({fk.child for fk in links} | set(primary)) - set(columns):
        raise ValueError(f"keys of tables that are not declared: {', '.join(sorted(strays))}")
    return Catalog(tuple(tables), tuple(links))


def read_schema(spark: SparkSession, path: str) -> Catalog:
    """The declarations in the file at ``path``, which Spark must be able to read."""
    return parse_schema(spark.read.text(path, wholetext=True).first()[0])
