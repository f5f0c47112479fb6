"""Checking and flattening configuration documents of any shape.

A configuration document is walked to its scalar leaves.  A leaf's path joins
the keys from the root with ``" -> "``; an element inside an array contributes
``"#"`` instead of its position, so reordering array elements never changes the
leaf set.  Only a root array keeps its 0-based positions.  Empty objects and
arrays give no leaf, JSON null gives a null value, and values lose their type:
strings appear without quotes, booleans as ``true``/``false`` and numbers by
numeric value (``1.50`` and ``1.5`` give ``1.5``; ``16`` and ``"16"`` give ``16``).

Depth is unbounded and duplicate keys must be detected, which no built-in JSON
function does in one pass, so this is the one place where documents are walked
in Python: an Arrow function, one document per row, no shuffle.  Only a few documents' results
are Python objects at a time; those of the whole batch are held in Arrow's compact form.
"""

from __future__ import annotations

import decimal
import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Objects and arrays may nest at most this many levels.
MAX_DEPTH = 100

LEAF = StructType([StructField("path", StringType()), StructField("value", StringType())])
LEAVES = ArrayType(LEAF)

# Documents whose results are Python objects at the same time.
DOCUMENTS_AT_ONCE = 100

SEP = " -> "

_STRING = re.compile(r'"(?:[^"\\]|\\.)*"')
_BLANK = re.compile(r"[ \t\n\r]*")


def number_text(d: decimal.Decimal) -> str:
    """Canonical text of a JSON number: its numeric value, fixed-point, no trailing zeros."""
    if d == 0:
        return "0"
    with decimal.localcontext() as ctx:
        ctx.prec = 400
        n = d.normalize()
        if n.as_tuple().exponent >= 0:
            try:
                return format(n.quantize(decimal.Decimal(1)), "f")
            except decimal.InvalidOperation:
                return str(n)
        return format(n, "f")


def scalar_text(v) -> str | None:
    """Text of a JSON scalar (None for JSON null)."""
    if v is None:
        return None
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, decimal.Decimal):
        return number_text(v)
    if isinstance(v, int):
        return str(v)
    return str(v)


def _depth(node) -> int:
    """Container nesting depth, iteratively (documents may be deeper than the stack)."""
    best = 0
    stack = [(node, 1)]
    while stack:
        cur, d = stack.pop()
        if isinstance(cur, _Obj):
            best = max(best, d)
            stack.extend((v, d + 1) for _, v in cur.pairs)
        elif isinstance(cur, list):
            best = max(best, d)
            stack.extend((v, d + 1) for v in cur)
    return best


class _Obj:
    __slots__ = ("pairs",)

    def __init__(self, pairs):
        self.pairs = pairs


def _no_constants(name: str):
    raise ValueError(f"not standard JSON: {name}")


def _parse(text: str):
    """Parse standard JSON keeping every key/value pair of every object, numbers as Decimal.

    ``NaN`` and ``Infinity`` are not JSON and are rejected, as Spark's parsers do.
    """
    return json.loads(text, object_pairs_hook=_Obj, parse_float=decimal.Decimal, parse_constant=_no_constants)


def problem(text: str | None) -> str | None:
    """Why a document cannot be used, or None: null, malformed, duplicate_key, too_deep."""
    if text is None:
        return "null"
    try:
        doc = _parse(text)
    except RecursionError:
        # Nested deeper than the parser's recursion limit, far beyond MAX_DEPTH, unless cut off.
        outside = _STRING.sub("", text)
        closed = outside.count("{") == outside.count("}") and outside.count("[") == outside.count("]")
        return "too_deep" if closed else "malformed"
    except ValueError:
        return "malformed"
    stack = [doc]
    while stack:
        cur = stack.pop()
        if isinstance(cur, _Obj):
            keys = [k for k, _ in cur.pairs]
            if len(keys) != len(set(keys)):
                return "duplicate_key"
            stack.extend(v for _, v in cur.pairs)
        elif isinstance(cur, list):
            stack.extend(cur)
    if _depth(doc) > MAX_DEPTH:
        return "too_deep"
    return None


def _members(text: str, at: int):
    """(key, start, end) of each member of the valid object or array at ``at``; an element has no key."""
    read = json.JSONDecoder().raw_decode
    keyed = text[at] == "{"
    at = _BLANK.match(text, at + 1).end()
    while text[at] not in "]}":
        key = None
        if keyed:
            key, at = read(text, at)
            at = _BLANK.match(text, _BLANK.match(text, at).end() + 1).end()
        start = at
        _, at = read(text, start)
        yield key, start, at
        at = _BLANK.match(text, at).end()
        if text[at] == ",":
            at = _BLANK.match(text, at + 1).end()


def elements(text: str, field: str) -> list[str]:
    """The elements of the array ``field`` of a valid document, each exactly as written.

    Built-in functions write numbers anew and round long ones.  Other documents have no elements.
    """
    start = _BLANK.match(text).end()
    if text[start] != "{":
        return []
    for key, at, _ in _members(text, start):
        if key == field and text[at] == "[":
            return [text[a:b] for _, a, b in _members(text, at)]
    return []


def leaves(text: str | None) -> list[tuple[str, str | None]] | None:
    """All (path, value) leaves of a document, repeats kept; None when unparseable."""
    if text is None:
        return None
    try:
        doc = _parse(text)
    except (ValueError, RecursionError):
        return None
    out: list[tuple[str, str | None]] = []
    if isinstance(doc, list):
        stack = [(str(i), v) for i, v in enumerate(doc)]
    elif isinstance(doc, _Obj):
        stack = [(k, v) for k, v in doc.pairs]
    else:
        return out
    stack.reverse()
    while stack:
        path, cur = stack.pop()
        if isinstance(cur, _Obj):
            stack.extend(reversed([(path + SEP + k, v) for k, v in cur.pairs]))
        elif isinstance(cur, list):
            stack.extend(reversed([(path + SEP + "#", v) for v in cur]))
        else:
            out.append((path, scalar_text(cur)))
    return out


def results(texts: pa.Array, function: Callable, kind: pa.DataType) -> pa.Array:
    """``function`` of every text, worked out for ``DOCUMENTS_AT_ONCE`` texts at a time."""
    return pa.concat_arrays([pa.array([function(t) for t in texts.slice(at, DOCUMENTS_AT_ONCE).to_pylist()], kind)
                             for at in range(0, max(len(texts), 1), DOCUMENTS_AT_ONCE)])


@F.arrow_udf(StringType())
def _problem_udf(texts: pa.Array) -> pa.Array:
    return results(texts, problem, pa.string())


@F.arrow_udf(LEAVES)
def _leaves_udf(texts: pa.Array) -> pa.Array:
    return results(texts, leaves, pa.list_(pa.struct([("path", pa.string()), ("value", pa.string())])))


def json_problem(col) -> Column:
    """Column: why the JSON text cannot be used (null, malformed, duplicate_key, too_deep) or null."""
    c = F.col(col) if isinstance(col, str) else col
    return _problem_udf(c)


def json_leaves(col) -> Column:
    """Column: array<struct<path, value>> of all scalar leaves of the JSON text."""
    c = F.col(col) if isinstance(col, str) else col
    return _leaves_udf(c)


def json_elements(col: Column, field: str) -> Column:
    """Column: array<string> with the exact text of each element of a valid document's array ``field``."""
    @F.arrow_udf(ArrayType(StringType()))
    def cut(texts: pa.Array) -> pa.Array:
        return results(texts, lambda t: None if t is None else elements(t, field), pa.list_(pa.string()))

    return cut(col)
