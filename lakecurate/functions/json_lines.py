"""Classifying and flattening newline-delimited JSON delivery lines with Spark's own functions.

Spark's ``from_json`` is lenient in ways that matter for a raw zone: it accepts text after the first
value, and it prints numbers anew (``880.60`` becomes ``880.6``). So a line is parsed inside brackets,
which text after the value breaks, and numbers are turned into strings before the parse: one regular
expression walks over each line, skips its strings, and puts every number, true and false in
quotes behind a mark that tells them from real strings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import orders

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
OBJECT = "object"

#: Begin values that were a number, true or false, and those that were a string. Unicode keeps these code points out of text.
_LITERAL, _TEXT = "\uffff", "\ufffe"
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
# Possessive quantifiers keep the walk linear and free of recursion, however long a line is.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_NEXT_LITERAL = rf'\G((?:[^"\-0-9tf]++|"{_STRING_REST})*+)({_NUMBER}|true|false)'
_NEXT_STRING_VALUE = rf'\G((?:[^":]++|:(?!\s*+")|"{_STRING_REST})*+:\s*+")({_STRING_REST})'


def line_kind(payload: Column) -> Column:
    """'object', 'not_object' or 'not_json' for one line, decided by Spark's own JSON parser.

    That parser stops after the first value, so the line is parsed twice: as the only element of an
    array and as the only value of an object. Text after the value breaks at least one of the two.
    """
    element = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", _STRICT)
    valid = F.coalesce((F.size(element) == 1) & _only_value(payload), F.lit(False))
    return F.when(~valid, NOT_JSON).when(_opens_object(payload), OBJECT).otherwise(NOT_OBJECT)


def _only_value(payload: Column) -> Column:
    return F.size(F.from_json(F.concat(F.lit('{"v":'), payload, F.lit("}")), "map<string,string>", _STRICT)) == 1


def _opens_object(payload: Column) -> Column:
    return payload.rlike(r"^[ \t\r\n]*\{")


def _parsed(payload: Column, marked: Column, kind: T.DataType, result: Callable[[Column], Column]) -> Column:
    """``result`` of the line's object, read as ``kind``; null if the line is not one strict JSON object."""
    wrapped = T.StructType().add("line", T.ArrayType(kind)).add("end", T.StringType())
    parsed = F.from_json(F.concat(F.lit('{"line":['), marked, F.lit('],"end":""}')), wrapped, _STRICT)

    def checked(p: Column) -> Column:
        # The end is only reached if nothing but the value stands in the array. Text could close the array
        # itself, so lines that hold such a bracket take a second parse.
        alone = (F.size(p["line"]) == 1) & p["end"].isNotNull() & (~F.contains(payload, F.lit("]")) | _only_value(payload))
        return F.when(alone, result(p["line"][0]))

    # Passing the parse through an array names it, so that it is made once and not for each use.
    return F.when(_opens_object(payload), F.transform(F.array(parsed), checked)[0])


def _as_written(value: Column) -> Column:
    """A value's text without the marks: strings decoded, numbers as written, nested values as JSON."""
    nested = F.regexp_replace(value, f'"{_LITERAL}([^"]*)"', "$1")
    return F.when(F.startswith(value, F.lit(_LITERAL)), F.substring(value, 2, 2**31 - 1)).when(F.contains(value, F.lit(_LITERAL)), nested).otherwise(value)


def line_record(payload: Column, fields: Sequence[str] | Mapping[str, Sequence[str]] = tuple(orders.LINE_FIELDS)) -> Column:
    """A struct with the given top-level fields of a line as text; null unless the line is one strict JSON object.

    Strings are decoded, numbers stay as written, true and false are text, null and missing fields are null. A mapping
    gives, for each name in the struct, the spellings of its field in the line; the first that is not null counts.
    """
    spellings = dict(fields) if isinstance(fields, Mapping) else {f: [f] for f in fields}
    read = [s for own in spellings.values() for s in own]
    marked = F.regexp_replace(payload, _NEXT_LITERAL, f'$1"{_LITERAL}$2"')
    # Names may differ in case alone, so the values are told apart by their place.
    place = {s: f"f{i}" for i, s in enumerate(read)}
    placed = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(len(read))])

    def named(record: Column) -> Column:
        text = lambda r: F.struct(*[F.coalesce(*[_as_written(r[place[s]]) for s in own]).alias(n) for n, own in spellings.items()])
        return F.transform(F.array(record.cast(placed)), text)[0]

    return _parsed(payload, marked, T.StructType([T.StructField(s, T.StringType()) for s in read]), named)


def line_fields(payload: Column) -> Column:
    """The top-level fields of a line as an array of (name, type, text); null unless it is one strict JSON object.

    Types are 'string', 'number', 'boolean', 'null', 'array' and 'object'. Of a repeated name the last value counts.
    """
    marked = F.regexp_replace(F.regexp_replace(payload, _NEXT_STRING_VALUE, f"$1{_TEXT}$2"), _NEXT_LITERAL, f'$1"{_LITERAL}$2"')

    def last_of_each(record: Column) -> Column:
        names, entries = F.map_keys(record), F.map_entries(record)
        last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
        return F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last)

    def described(entry: Column) -> Column:
        value = entry["value"]
        text = F.substring(value, 2, 2**31 - 1)
        kind = (
            F.when(value.isNull(), "null").when(F.startswith(value, F.lit(_TEXT)), "string")
            .when(F.startswith(value, F.lit(_LITERAL)), F.when(text.isin("true", "false"), "boolean").otherwise("number"))
            .when(F.startswith(value, F.lit("[")), "array").otherwise("object")
        )
        return F.struct(entry["key"].alias("name"), kind.alias("type"), F.when(kind.isin("string", "boolean", "number"), text).otherwise(value).alias("text"))

    return _parsed(payload, marked, T.MapType(T.StringType(), T.StringType()), lambda r: F.transform(last_of_each(r), described))
