"""Type rules for CSV text values, and the publishable catalog types.

A column's type is the first rule that every non-null value meets:

``boolean``        true or false, any case
``bigint``         optional '-', digits without leading zeros, fits 64 bits
``double``         decimal or exponent notation without leading zeros, and at
                   least one value with a fraction or exponent
``date``           a real ``yyyy-MM-dd`` date
``timestamp_ntz``  a real date, optionally ``' '`` or ``'T'``, ``HH:mm:ss``,
                   up to six fraction digits and ``Z`` or an offset (to UTC)
``string``         anything else, and columns without values

Leading or trailing spaces make a value text.  Every rule pairs a regular
expression with Spark's own ``try_cast``, so a value that passes casts
without error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from csvtide.functions.events import iso_to_utc

TYPE_ORDER = ["boolean", "bigint", "double", "date", "timestamp_ntz", "string"]

BOOLEAN_RE = r"^(?i:true|false)\z"
INTEGER_RE = r"^-?(?:0|[1-9][0-9]*)\z"
NUMBER_RE = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SPARK_TYPES = {
    "boolean": T.BooleanType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "string": T.StringType(),
}


def is_boolean(v: Column) -> Column:
    return v.rlike(BOOLEAN_RE)


def is_bigint(v: Column) -> Column:
    return v.rlike(INTEGER_RE) & v.try_cast(T.LongType()).isNotNull()


def is_number(v: Column) -> Column:
    return v.rlike(NUMBER_RE)


def has_fraction_or_exponent(v: Column) -> Column:
    return v.rlike(r"[.eE]")


def is_date(v: Column) -> Column:
    return v.rlike(DATE_RE) & v.try_cast(T.DateType()).isNotNull()


def is_timestamp(v: Column) -> Column:
    return iso_to_utc(v).isNotNull()


def typed_value(type_name: str, v: Column) -> Column:
    """Cast text to a known type; the rules guarantee the cast succeeds."""
    if type_name == "boolean":
        return F.lower(v) == "true"
    if type_name == "timestamp_ntz":
        return iso_to_utc(v)
    if type_name == "string":
        return v
    return v.cast(SPARK_TYPES[type_name])


def typed_sql(type_name: str, value: str) -> str:
    """:func:`typed_value` as SQL text, for views; ``value`` is the SQL of a text column."""
    if type_name == "string":
        return value
    if type_name == "boolean":
        return f"lower({value}) = 'true'"
    if type_name != "timestamp_ntz":
        return f"CAST({value} AS {type_name})"
    zone = "'([+-][0-9]{2}):([0-9]{2})$'"
    # An offset reads as a signed number like -0330, hours and minutes alike signed.
    offset = f"try_cast(replace(regexp_extract({value}, {zone}, 0), ':', '') AS INT)"
    local = f"CAST(regexp_replace({value}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP_NTZ)"
    return f"timestampadd(MINUTE, -coalesce({offset} DIV 100 * 60 + {offset} % 100, 0), {local})"


def canonical_text(type_name: Column, v: Column) -> Column:
    """Text of the typed value, so equal typed values have equal text."""
    return (
        F.when(type_name == "boolean", F.lower(v))
        .when(type_name == "bigint", v.try_cast(T.LongType()).cast("string"))
        .when(type_name == "double", F.when(v.try_cast(T.DoubleType()) == 0, F.lit("0.0"))
              .otherwise(v.try_cast(T.DoubleType()).cast("string")))
        .when(type_name == "date", v.try_cast(T.DateType()).cast("string"))
        .when(type_name == "timestamp_ntz", iso_to_utc(v).cast("string"))
        .otherwise(v)
    )


# Publishable catalog types by Spark type name; everything else is text.
PUBLISHED = {
    "tinyint": "int",
    "smallint": "int",
    "int": "int",
    "bigint": "bigint",
    "float": "double",
    "double": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "timestamp_ntz": "timestamp_ntz",
    "string": "string",
}


def published_type(data_type: T.DataType) -> str:
    """Publishable type of a Spark type: integers, doubles, boolean, date,
    zone-free timestamp, or text for everything else."""
    return PUBLISHED.get(data_type.simpleString(), "string")


def conformed(df):
    """``df`` with every column converted to its publishable type.

    Integers, doubles, booleans, dates and timestamps keep their values
    (zone-aware timestamps become zone-free UTC values when the session
    time zone is UTC); every other type, decimals included, becomes its text
    form, so no value is lost.
    """
    out = []
    for field in df.schema.fields:
        target = published_type(field.dataType)
        col = F.col(f"`{field.name}`")
        if target == "string" and not isinstance(field.dataType, T.StringType):
            expr = F.to_json(col) if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)) else col.cast("string")
        else:
            expr = col.cast(target)
        out.append(expr.alias(field.name))
    return df.select(*out)
