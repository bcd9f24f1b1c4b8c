"""Strict JSON decoding as Column expressions.

A payload counts only when it is exactly one JSON object in valid UTF-8: no
single quotes, no ``NaN``, no text after the object. Numbers and booleans keep
their JSON text (``450000.00`` stays so), and a wrongly typed field alone is NULL.

Spark's reader stops after the first complete value and rewrites numbers, so
the text is prepared for it: numbers and booleans are put in quotes, and the
object is read as the first of two array elements. The second holds a hash of
the text and is found in its place only when nothing else follows the object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number or boolean that is a value, after everything since the last one that is neither.
BARE_VALUE = (
    r'\G((?:[^"0-9tf-]|"(?:[^"\\]|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false)(?!\s*+:)"
)
END = "_end"
TEXT, TEXTS = T.StringType(), T.ArrayType(T.StringType())


def _read(text: Column, fields: T.StructType) -> Column:
    """The object and its end mark as an array, and the mark that is due."""
    loose = [T.StructField(f.name, T.VariantType() if f.dataType in (TEXT, TEXTS) else f.dataType) for f in fields]
    mark = F.xxhash64(text).cast("string")
    quoted = F.regexp_replace(text, BARE_VALUE, '$1"$2"')
    marked = F.concat(F.lit("["), quoted, F.lit(f',{{"{END}":"'), mark, F.lit('"}]'))
    schema = T.ArrayType(T.StructType([*loose, T.StructField(END, TEXT)]))
    return F.struct(F.from_json(F.when(F.is_valid_utf8(text), marked), schema, STRICT_JSON).alias("found"), mark.alias("mark"))


def _typed(value: Column, kind: T.DataType) -> Column:
    """A field's value, or NULL when the JSON holds another type."""
    if kind == TEXT:
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if kind == TEXTS:
        return F.when(F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(value, "$", "array<string>"))
    return value


def _verdict(read: Column, fields: T.StructType) -> tuple[Column, Column]:
    found = read["found"]
    first = F.get(found, 0)
    whole = (F.size(found) == 2) & first.isNotNull() & (F.get(found, 1)[END] == read["mark"])
    is_object = F.coalesce(whole, F.lit(False))
    return is_object, F.when(is_object, F.struct(*[_typed(first[f.name], f.dataType).alias(f.name) for f in fields]))


def parse_object(text: Column, struct_ddl: str) -> tuple[Column, Column]:
    """Parse ``text`` as one JSON object with the fields of ``struct_ddl``: text, arrays and structs of text, or variants.

    Returns ``(is_object, record)``: ``is_object`` is true when the text is
    exactly one JSON object; ``record`` holds the fields, or is NULL otherwise.
    """
    fields = T.StructType.fromDDL(struct_ddl)
    return _verdict(_read(text, fields), fields)


def to_json_bytes(*cols: Column | str) -> Column:
    """Serialise columns as one UTF-8 JSON object; NULL fields are left out."""
    return F.to_json(F.struct(*cols)).cast("binary")


def with_parsed_object(df: DataFrame, text: Column, struct_ddl: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``_is_object`` and ``_record`` (see :func:`parse_object`), parsing each row once.

    The parse result leaves through a generator, which the optimizer does not
    inline into later filters: a filter on the parsed fields (say, on a reject
    reason) would otherwise be pushed below this step with the whole JSON parse
    copied into its condition, parsing every row several times.
    """
    fields = T.StructType.fromDDL(struct_ddl)
    staged = df.select(*keep, F.inline_outer(F.array(F.struct(_read(text, fields).alias("_read")))))
    is_object, record = _verdict(F.col("_read"), fields)
    return staged.select(*keep, is_object.alias("_is_object"), record.alias("_record"))


# A JSON string, and the same with the mark that _marked() sets.
ANY_STRING = r'"((?:[^"\\]|\\.)*+)"'
MARKED_STRING = r'"~((?:[^"\\]|\\.)*+)"'


def _marked(text: Column) -> Column:
    """``text`` with numbers and booleans in quotes, and ``~`` at the start of every string and key.

    Spark reads an object or array that stands where text belongs as its JSON
    text. The mark tells such text from a string that looks like it.
    """
    return F.regexp_replace(F.regexp_replace(text, BARE_VALUE, '$1"$2"'), ANY_STRING, '"~$1"')


def array_elements(text: Column) -> Column:
    """The elements of ``text`` as JSON texts in order, or NULL when it isn't exactly one strict JSON array.

    An element that is an object keeps its text, repeated keys included, with
    numbers and booleans in quotes, ready for :func:`parse_object`. Any other
    element is NULL.
    """
    end = F.xxhash64(text).cast("string")
    whole = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), _marked(text), F.lit(',["'), end, F.lit('"]]')))

    def elements(found: Column) -> Column:
        plain = F.transform(F.get(found, 0), lambda e: F.when(F.substring(e, 1, 1) == "{", F.regexp_replace(e, MARKED_STRING, '"$1"')))
        return F.when((F.size(found) == 2) & (F.get(F.get(found, 1), 0) == end), plain)

    return F.transform(F.array(F.from_json(whole, "array<array<string>>", STRICT_JSON)), elements)[0]


def _marked_schema(paths: list[str]) -> str:
    """A struct of text for dotted paths, with marked names."""
    tree: dict = {}
    for path in paths:
        node = tree
        for name in path.split("."):
            node = node.setdefault(name, {})

    def ddl(node: dict) -> str:
        return "struct<" + ", ".join(f"`~{name}`: {ddl(below) if below else 'string'}" for name, below in node.items()) + ">"

    return ddl(tree)


def with_first_of(df: DataFrame, text: Column, field: str, paths: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus what the first element of an object's array ``field`` holds.

    ``_is_object`` tells whether ``text`` is exactly one strict JSON object,
    ``_elements`` how many elements its ``field`` has, NULL unless it is an array, and
    ``_leaves`` the texts at dotted ``paths`` of the first. Numbers and booleans keep
    their JSON text, anything else that isn't text is NULL, and of repeated keys the last counts.
    """
    end = F.xxhash64(text).cast("string")
    whole = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), _marked(text), F.lit(',{"_end":"'), end, F.lit('"}]')))
    found = F.from_json(whole, f"array<struct<`~{field}`: string, _end: string>>", STRICT_JSON)
    # Generators keep later filters from copying a parse into their conditions.
    staged = df.select(*keep, F.inline_outer(F.array(F.struct(found.alias("_found"), end.alias("_mark")))))
    is_object = F.coalesce((F.size("_found") == 2) & F.get("_found", F.lit(0)).isNotNull() & (F.get("_found", F.lit(1))["_end"] == F.col("_mark")), F.lit(False))
    held = F.get("_found", F.lit(0))[f"~{field}"]
    elements = F.from_json(F.when(is_object & held.startswith("["), held), "array<string>", STRICT_JSON)
    listed = staged.select(*keep, is_object.alias("_is_object"), elements.alias("_all"))
    first = F.get("_all", F.lit(0))
    record = F.from_json(F.when(first.startswith("{"), first), _marked_schema(paths), STRICT_JSON)
    read = listed.select(*keep, "_is_object", F.size("_all").alias("_size"), F.inline_outer(F.array(F.struct(record.alias("_first")))))

    def leaf(path: str) -> Column:
        value = F.col("_first")
        for name in path.split("."):
            value = value[f"~{name}"]
        return F.when(value.startswith("~"), F.substring(value, 2, 2**31 - 1))

    leaves = F.struct(*[leaf(path).alias(path) for path in paths])
    return read.select(*keep, "_is_object", F.when(F.col("_size") >= 0, F.col("_size")).alias("_elements"), leaves.alias("_leaves"))
