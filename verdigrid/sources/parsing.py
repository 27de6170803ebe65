"""Helpers for inputs that are expensive to parse."""

from __future__ import annotations

from pyspark.sql import DataFrame

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt')"""


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns via a one-row generator so the optimizer cannot inline and re-evaluate them."""
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def strict_json_sql(fields_ddl: str) -> str:
    """Return SQL that parses ``body`` as a struct; null unless it is valid JSON for the schema.

    Spark's parser stops after the first value. Wrapping the body in an envelope that ends with its
    checksum detects any trailing content.
    """
    envelope = (
        """concat('{"replies": [', body, '], "checksum": ', xxhash64(body), '}')"""
    )
    schema = f"struct<replies: array<struct< {fields_ddl} >>, checksum: bigint, corrupt: string>"
    return f"""transform(array(from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})), found ->
        if(found.corrupt IS NULL AND found.checksum = xxhash64(body) AND size(found.replies) = 1,
           found.replies[0], NULL))[0]"""
