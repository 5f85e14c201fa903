"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.schemas import BASE_EPOCH, CLOSE_HOLD_STEPS, SHIFT_SECONDS, TS_FORMAT

EPOCH_NTZ = dt.datetime(1970, 1, 1)
RUN_START = dt.datetime(2024, 1, 1)  # wall-clock label of step 0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def step_of(c: str | Column = "timestep") -> Column:
    """Integer step of a float ``timestep``; floor, so every engine agrees."""
    return F.floor(col_of(c)).cast("bigint")


def is_number(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def number_or_null(c: str | Column) -> Column:
    """The value, with NaN turned into NULL so aggregates skip it."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def faster_than(c: str | Column, limit: float) -> Column:
    """Strict ``c > limit`` compared as 32-bit floats; NULL and NaN never pass.

    Spark orders NaN above every number, so NaN is excluded explicitly.  The
    NULL test comes first, so the result is never NULL, and the plain
    conjunction lets the scan push ``IsNotNull`` and the comparison down.
    """
    c = col_of(c)
    return is_number(c) & (c > F.lit(limit).cast("float"))


def slower_than(c: str | Column, limit: float) -> Column:
    """Strict ``c < limit`` as 32-bit floats; NULL and NaN never pass."""
    c = col_of(c)
    return is_number(c) & (c < F.lit(limit).cast("float"))


def non_empty(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


def step_timestamp(step: str | Column, base_epoch: int = BASE_EPOCH,
                   shift_seconds: int = SHIFT_SECONDS) -> Column:
    """Zone-free wall-clock label of a step: base + step + shift seconds after 1970-01-01."""
    seconds = col_of(step).cast("bigint") + F.lit(base_epoch + shift_seconds)
    return F.timestamp_add("SECOND", seconds, F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def step_event_time(step: str | Column) -> Column:
    """Zoned event time of a step (run start + step seconds), for watermarks.

    Watermarks need a TIMESTAMP column, not TIMESTAMP_NTZ.
    """
    start = int((RUN_START - EPOCH_NTZ).total_seconds())
    return F.timestamp_seconds(col_of(step).cast("double") + F.lit(start))


def format_ts(c: str | Column) -> Column:
    return F.date_format(col_of(c), TS_FORMAT)


def parse_ts(c: str | Column) -> Column:
    """Undo :func:`format_ts`; null for text in any other form and for dates that don't exist."""
    text = col_of(c)
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), text.try_cast("timestamp_ntz"))


def conform(schema: StructType) -> list[Column]:
    """Cast every field of ``schema`` to its type, in schema order."""
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]


JSON_WRITE_OPTIONS = {"timestampNTZFormat": TS_FORMAT, "ignoreNullFields": "false"}
JSON_READ_OPTIONS = {"timestampNTZFormat": TS_FORMAT, "allowNonNumericNumbers": "true"}


def encode_event(schema: StructType, *columns: str) -> Column:
    """One flat JSON object per row: every field present, NULL as null,
    timestamps as ``yyyy-MM-dd HH:mm:ss`` and NaN as a bare ``NaN``.

    ``to_json`` quotes non-finite floats; the fixed key names make the bare
    form safe to restore, since a quote inside a text value is escaped.
    """
    names = list(columns) or schema.fieldNames()
    doc = F.to_json(F.struct(*[F.col(n) for n in names]), JSON_WRITE_OPTIONS)
    floats = [f.name for f in schema.fields
              if f.name in names and f.dataType.typeName() in ("float", "double")]
    if floats:
        pattern = '"(' + "|".join(floats) + ')":"(NaN|Infinity|-Infinity)"'
        doc = F.regexp_replace(doc, pattern, '"$1":$2')
    return doc


def _fitting_value(value: Column, kind: str) -> tuple[Column, Column]:
    """A field's value as ``kind``, and whether the JSON value is of that kind, null or absent."""
    found = F.schema_of_variant(value)
    missing = found.isNull() | (found == "VOID")
    if kind == "float":
        number = found.isin("BIGINT", "FLOAT", "DOUBLE") | found.startswith("DECIMAL")
        return F.try_variant_get(value, "$", "float"), missing | number
    text = F.when(found == "STRING", F.try_variant_get(value, "$", "string"))
    if kind == "timestamp_ntz":
        text = parse_ts(text)
    return text, missing | text.isNotNull()


def _parsed_event(text: Column, schema: StructType) -> Column:
    """The text as the first of two array entries, each known field a variant."""
    fields = ", ".join(f"`{f.name}` variant" for f in schema.fields)
    return F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"array<struct<{fields}>>",
                       {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})


def _fits(parsed: Column, text: Column, schema: StructType) -> Column:
    """Whether the text is one complete object whose known fields have their own kinds."""
    event = F.get(parsed, F.lit(0))
    whole = (text.rlike(r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$") & event.isNotNull()
             & (F.size(parsed) == 2) & F.get(parsed, F.lit(1)).isNull())
    return reduce(Column.__and__, [_fitting_value(event[f.name], f.dataType.typeName())[1] for f in schema.fields], whole)


def decode_event(c: str | Column, schema: StructType) -> Column:
    """JSON text as a struct of ``schema``; null unless the text is one complete, fitting object.

    Each known field must be absent, null or of its own kind: a number (integer form
    and NaN included), a string, or a ``yyyy-MM-dd HH:mm:ss`` timestamp. The fields
    are parsed as variants, which keep the kind that the text gave them. The text is
    parsed as the first of two array entries, so whatever follows the object shows.
    """
    parsed = _parsed_event(col_of(c), schema)
    values = [_fitting_value(F.get(parsed, F.lit(0))[f.name], f.dataType.typeName())[0].alias(f.name) for f in schema.fields]
    return F.when(_fits(parsed, col_of(c), schema), F.struct(*values))


def is_event(c: str | Column, schema: StructType) -> Column:
    """Whether :func:`decode_event` can decode the text.

    The parsed text is bound as the item of an array of one, so that Spark parses it
    once and not again for every field.
    """
    text = col_of(c)
    return F.coalesce(F.exists(F.array(_parsed_event(text, schema)), lambda parsed: _fits(parsed, text, schema)), F.lit(False))


def action_message(action: str | Column, target_id: str | Column, hold: int = CLOSE_HOLD_STEPS) -> Column:
    """Log line of a control action; ``hold`` is how many steps a closed lane stays closed."""
    action, target = col_of(action), col_of(target_id)
    return (F.when(action == "stop", F.concat(F.lit("stopping speeding vehicle "), target))
            .when(action == "close", F.concat(F.lit("closing congested lane "), target,
                                             F.lit(f" for {hold} timesteps")))
            .when(action == "reopen", F.concat(F.lit("reopening lane "), target)))
