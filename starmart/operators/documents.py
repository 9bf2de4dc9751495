"""Document-collection operators: typed reads of JSON bodies, keyed views,
field-equality selectors and field coverage audits.

Bodies are parsed once into Spark's VARIANT type, which keeps each value's
JSON kind.  That makes reads type-strict the way a document store is: the text
``"2020"`` is not the number ``2020``, a missing field differs from a JSON
null, and an integer field holding ``20.5`` reads as NULL in that column only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON kinds of a variant value as reported by ``schema_of_variant``.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_KIND_OF = {
    T.LongType(): "integer",
    T.IntegerType(): "integer",
    T.StringType(): "string",
    T.DoubleType(): "number",
    T.BooleanType(): "boolean",
}


def _path(field: str) -> str:
    # A bracketed path addresses any field name exactly, case included.
    return "$['" + field.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field_value(doc: Column, field: str) -> Column:
    """The field's value as VARIANT; SQL NULL when the field is missing."""
    return F.variant_get(doc, _path(field), "variant")


def kind_of(schema: Column) -> Column:
    """The JSON kind named by a ``schema_of_variant`` string: 'null',
    'integer', 'decimal', 'number', 'string', 'boolean', 'object', 'array';
    SQL NULL for a missing value."""
    return (F.when(schema.isNull(), F.lit(None))
            .when(schema == "VOID", F.lit("null"))
            .when(schema.isin(*_INTEGER_KINDS), F.lit("integer"))
            .when(schema.startswith("DECIMAL"), F.lit("decimal"))
            .when(schema.isin("DOUBLE", "FLOAT"), F.lit("number"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("other")))


def json_kind(value: Column) -> Column:
    """The JSON kind of a VARIANT value (see :func:`kind_of`)."""
    return kind_of(F.schema_of_variant(value))


def _matches(kind: Column, schema: Column, data_type: T.DataType) -> Column:
    """Whether a value of ``kind`` is what ``data_type`` reads: integral
    numbers for integer types, any number for doubles, strings for text,
    booleans for booleans."""
    want = _KIND_OF[data_type]
    if want == "integer":
        return (kind == "integer") | ((kind == "decimal") & schema.endswith(",0)"))
    if want == "number":
        return kind.isin("integer", "decimal", "number")
    return kind == want


def has_kind(value: Column, data_type: T.DataType) -> Column:
    """Whether a VARIANT value is of the JSON kind that ``data_type`` reads."""
    schema = F.schema_of_variant(value)
    return _matches(kind_of(schema), schema, data_type)


def typed_field(doc: Column, field: str, data_type: T.DataType) -> Column:
    """The field read strictly as ``data_type``: NULL when missing, JSON null,
    of another kind, or out of range."""
    value = field_value(doc, field)
    return F.when(has_kind(value, data_type),
                  F.try_variant_get(doc, _path(field), data_type.simpleString()))


def with_fields(parsed: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Valid documents with, per field ``f``, its VARIANT value ``__v_f`` and
    the ``schema_of_variant`` string of that value ``__s_f``.

    Each value is extracted once and its kind computed once; the later
    projections only read those columns.
    """
    docs = parsed.where(F.col("_status") == "document")
    values = docs.select(*keep, "_doc", *[field_value(F.col("_doc"), f).alias(f"__v_{f}")
                                          for f in fields])
    return values.select("*", *[F.schema_of_variant(F.col(f"__v_{f}")).alias(f"__s_{f}")
                                for f in fields])


def _typed(field: str, data_type: T.DataType) -> Column:
    value, schema = F.col(f"__v_{field}"), F.col(f"__s_{field}")
    return F.when(_matches(kind_of(schema), schema, data_type),
                  F.try_variant_get(value, "$", data_type.simpleString()))


def parse_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc`` (the body as VARIANT, NULL when not valid JSON) and
    ``_status``: 'document', 'deleted' (an object whose ``_deleted`` is
    true) or 'invalid' (not JSON, or JSON that is not an object)."""
    parsed = df.withColumn("_doc", F.try_parse_json(F.col(body)))
    # Valid JSON text that starts with a brace is an object.
    is_object = F.col(body).rlike(r"^[ \t\n\r]*\{")
    deleted_value = field_value(F.col("_doc"), "_deleted")
    deleted = F.coalesce(
        (F.schema_of_variant(deleted_value) == "BOOLEAN")
        & F.try_variant_get(deleted_value, "$", "boolean"),
        F.lit(False))
    status = (F.when(F.col("_doc").isNull() | ~is_object, F.lit("invalid"))
              .when(deleted, F.lit("deleted"))
              .otherwise(F.lit("document")))
    return parsed.withColumn("_status", status)


def typed_or_rejected(parsed: DataFrame, schema: T.StructType, id_column: str = "doc_id",
                      body: str = "body") -> DataFrame:
    """All bodies in one pass: the id, ``kind`` ('document', 'deleted' or
    'invalid'), every ``schema`` field read strictly (NULL unless a document),
    and ``rejected_body``, the body where it is invalid.

    Nothing is filtered: Spark would move a filter on the kind below the parsed
    column and parse every body a second time.
    """
    kept = [id_column, "kind", "rejected_body"]
    kinds = parsed.withColumns({"kind": F.col("_status"), "rejected_body": F.when(F.col("_status") == "invalid", F.col(body))})
    values = kinds.select(*kept, *[F.when(F.col("kind") == "document", field_value(F.col("_doc"), f)).alias(f"__v_{f}")
                                   for f in schema.fieldNames()])
    typed = values.select("*", *[F.schema_of_variant(F.col(f"__v_{f}")).alias(f"__s_{f}") for f in schema.fieldNames()])
    return typed.select(*kept, *[_typed(f.name, f.dataType).alias(f.name) for f in schema.fields])


def _truthy_value(value: Column, kind: Column) -> Column:
    """JavaScript truthiness of a present VARIANT value of a known kind."""
    return (F.when(kind.isNull() | (kind == "null"), F.lit(False))
            .when(kind.isin("integer", "decimal", "number"),
                  F.coalesce(F.try_variant_get(value, "$", "double") != 0, F.lit(True)))
            .when(kind == "string", F.coalesce(F.length(F.try_variant_get(value, "$", "string")) > 0,
                                               F.lit(False)))
            .when(kind == "boolean", F.coalesce(F.try_variant_get(value, "$", "boolean"),
                                                F.lit(False)))
            .otherwise(F.lit(True)))


def keyed_view(parsed: DataFrame, key_field: str, values: Mapping[str, tuple[str, T.DataType]],
               id_column: str = "doc_id") -> DataFrame:
    """A map-only view: for each valid document whose ``key_field`` is truthy,
    one row (id, key_json, value columns).

    ``key_json`` is the key as compact JSON text, so the number 2020 and the
    text "2020" are different keys.  ``values`` maps an output column to the
    (document field, type) it is read from.
    """
    fields = list(dict.fromkeys([key_field, *[src for src, _ in values.values()]]))
    staged = with_fields(parsed, fields, keep=[id_column])
    key, key_schema = F.col(f"__v_{key_field}"), F.col(f"__s_{key_field}")
    return (staged.where(_truthy_value(key, kind_of(key_schema)))
            .select(F.col(id_column).alias("id"), F.to_json(key).alias("key_json"),
                    *[_typed(src, t).alias(out) for out, (src, t) in values.items()]))


def json_key(value: Any) -> str:
    """The compact JSON text of a Python key value, as stored in ``key_json``."""
    import json
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def view_lookup(view: DataFrame, key: Any) -> DataFrame:
    """The view rows for one key (type-strict: 2021 is not "2021")."""
    return view.where(F.col("key_json") == F.lit(json_key(key)))


def _equals_json(value: Column, kind: Column, literal: Any) -> Column:
    """Type-strict equality of a VARIANT value of a known kind with a literal."""
    if isinstance(literal, bool):
        return (kind == "boolean") & (F.try_variant_get(value, "$", "boolean") == literal)
    if isinstance(literal, (int, float)):
        return (kind.isin("integer", "decimal", "number")
                & (F.try_variant_get(value, "$", "double") == F.lit(float(literal))))
    if isinstance(literal, str):
        return (kind == "string") & (F.try_variant_get(value, "$", "string") == literal)
    if literal is None:
        return kind == "null"
    raise TypeError(f"unsupported selector value {literal!r}")


def find(parsed: DataFrame, selector: Mapping[str, Any], fields: Mapping[str, T.DataType],
         keep: Sequence[str] = (), limit: int | None = None, id_column: str = "doc_id"
         ) -> DataFrame:
    """Documents whose fields equal every selector value (type-strict, case
    sensitive; a missing field never matches), projected to ``fields``.

    All matches are returned unless ``limit`` asks for the first ``limit``
    matches in ``id_column`` order (a page, as a document store returns).
    """
    names = list(dict.fromkeys([*selector, *fields]))
    carried = list(dict.fromkeys([*keep, *([id_column] if limit is not None else [])]))
    staged = with_fields(parsed, names, carried)
    cond = F.lit(True)
    for name, literal in selector.items():
        kind = kind_of(F.col(f"__s_{name}"))
        cond = cond & F.coalesce(_equals_json(F.col(f"__v_{name}"), kind, literal), F.lit(False))
    matches = staged.where(cond)
    if limit is not None:
        matches = matches.orderBy(id_column).limit(limit)
    return matches.select(*keep, *[_typed(f, t).alias(f) for f, t in fields.items()])


def field_coverage(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """Per declared field: documents holding it with a value of its kind
    (present), as JSON null, without it (missing), or with another kind."""
    staged = with_fields(parsed, schema.fieldNames())
    states = ("present", "null_value", "missing", "wrong_type")
    aggs = []
    for f in schema.fields:
        sch = F.col(f"__s_{f.name}")
        kind = kind_of(sch)
        state = (F.when(kind.isNull(), F.lit("missing"))
                 .when(kind == "null", F.lit("null_value"))
                 .when(_matches(kind, sch, f.dataType), F.lit("present"))
                 .otherwise(F.lit("wrong_type")))
        for s_ in states:
            aggs.append(F.count(F.when(state == s_, F.lit(1))).alias(f"{f.name}__{s_}"))
    # One aggregate pass over the collection; the single result row is
    # reshaped into one row per field.
    wide = staged.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("field"),
                 *[F.col(f"`{f.name}__{s_}`").alias(s_) for s_ in states])
        for f in schema.fields])
    return wide.select(F.inline(rows))
