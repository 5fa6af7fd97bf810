"""Decoding JSON settings text into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_json_object(col: str | Column, schema: T.StructType) -> Column:
    """Parse text that must hold exactly one JSON object.

    Missing fields and JSON nulls give NULL, extra fields are ignored and
    white space anywhere is allowed.  Anything else (not an object, a field of
    the wrong type) fails the job instead of turning into NULLs; the error
    never quotes the text, which may hold credentials.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    # Parsed leniently with a corrupt-record column, so Spark never quotes the
    # text in an error; a bad record is then refused with a message of our own.
    with_corrupt = T.StructType(schema.fields + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(c, with_corrupt, {"columnNameOfCorruptRecord": "_corrupt"})
    # As the only element of an array the text must be one whole JSON value.
    listed = F.concat(F.lit("["), c, F.lit("]"))
    strict = F.try_parse_json(listed)
    ok = (trimmed.startswith(F.lit("{")) & trimmed.endswith(F.lit("}")) & parsed.isNotNull()
          & parsed["_corrupt"].isNull() & strict.isNotNull() & (F.json_array_length(listed) == 1))
    for f in schema.fields:
        kind = F.schema_of_variant(F.try_variant_get(strict, f"$[0].{f.name}", "variant"))
        wanted = "STRING" if isinstance(f.dataType, T.StringType) else "BIGINT" if isinstance(f.dataType, T.IntegralType) else None
        if wanted:
            ok = ok & F.coalesce(kind.isin(wanted, "VOID"), F.lit(True))
    ok = F.coalesce(ok, F.lit(False))
    fields = F.struct(*[parsed[f.name].alias(f.name) for f in schema.fields])
    return F.when(c.isNull(), F.lit(None).cast(schema)).when(ok, fields).otherwise(
        F.raise_error(F.lit("settings text is not one JSON object of the expected types")).cast(schema))


def json_fields(df: DataFrame, col: str, schema: T.StructType, drop: tuple = ()) -> DataFrame:
    """Replace the JSON text column ``col`` by its typed fields (minus ``drop``)."""
    keep = [c for c in df.columns if c != col]
    fields = [F.col(f"_parsed.{f.name}").alias(f.name) for f in schema.fields if f.name not in drop]
    return df.select(*keep, parse_json_object(col, schema).alias("_parsed")).select(*keep, *fields)
