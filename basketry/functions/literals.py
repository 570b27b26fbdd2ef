"""Reading the dict-like payload text of raw exports (Python literal syntax).

The backend writes billing address, items and payment as Python literals: strings in single
or double quotes with backslash escapes, ``None``, ``True``/``False``, numbers, lists and dicts.
This is not JSON, so Spark's JSON functions cannot read it directly.  A vectorised (Arrow)
pandas UDF rewrites each value as JSON text with the standard-library literal reader; Spark then
parses the JSON into a ``VARIANT`` and extracts typed fields with ``try_variant_get``.
"""

from __future__ import annotations

import ast
import json
import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _jsonable(value):
    if isinstance(value, dict):
        return {str(k): _jsonable(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_jsonable(v) for v in value]
    if isinstance(value, float) and not math.isfinite(value):
        return None
    if isinstance(value, (tuple, set, bytes, complex)):
        return str(value)
    return value


def literal_as_json(text: str | None) -> str | None:
    """JSON text of a Python literal, or None when the text is not a literal."""
    if text is None:
        return None
    try:
        # in ASCII, as two escapes that make one character are not text of their own
        return json.dumps(_jsonable(ast.literal_eval(text)))
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


@F.pandas_udf(T.StringType())
def literal_to_json(texts: pd.Series) -> pd.Series:
    return texts.map(literal_as_json, na_action="ignore")


def parse_literal(c) -> F.Column:
    """A Python-literal text column as a VARIANT (null when it does not parse)."""
    return F.try_parse_json(literal_to_json(c))
