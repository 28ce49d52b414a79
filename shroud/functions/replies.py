"""Strict checks of a model reply against the answer schema, as Columns.

A reply must be exactly one JSON value (white space around it allowed; a
repeated key keeps its last value) holding an object with exactly the keys
sensitivity, category, risk_score, confidence and rationale.  Text fields
must be JSON strings; risk_score an integer 0..100 (whole-valued numbers,
integer strings, also with an all-zero fraction, and booleans accepted);
confidence a number 0..1 (numeric strings and booleans accepted).  Strings
may carry surrounding white space and underscores between digits.

Spark's ``try_parse_json`` ignores text after the first value, so the reply
is also parsed wrapped in an array with a closing sentinel: only a reply that
is one complete value gives exactly ``[reply, sentinel]``.  A reply could
forge one sentinel, never two different ones.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shroud.functions.regex import SPACE

# The answer's keys, sorted.
ANSWER_KEYS = ("category", "confidence", "rationale", "risk_score", "sensitivity")
_SENTINELS = ("shroud:end:a9f3", "shroud:end:4c7e")
# Digit runs may hold single underscores between digits, as in "1_000".
_DIGITS = r"[0-9]+(?:_[0-9]+)*"
# A number written in a string: optional sign, decimal or exponent form.
_NUMERIC = (
    f"^{SPACE}*[+-]?(?:{_DIGITS}\\.?(?:{_DIGITS})?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?{SPACE}*$"
)
# An integer written in a string; an all-zero fraction ("100.0") is allowed.
_INTEGER = f"^{SPACE}*[+-]?{_DIGITS}(?:\\.0+)?{SPACE}*$"

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def last_key_wins(spark: SparkSession):
    """Parse JSON objects with repeated keys, keeping the last value.

    The setting is fixed into the plan when it is analysed and read again when
    it runs, so callers build and write their result inside this block.
    """
    old = spark.conf.get(DUPLICATE_KEYS_CONF, None)
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(DUPLICATE_KEYS_CONF)
        else:
            spark.conf.set(DUPLICATE_KEYS_CONF, old)


def _closes(reply: Column, sentinel: str) -> Column:
    wrapped = F.try_parse_json(F.concat(F.lit("["), reply, F.lit(f', "{sentinel}"]')))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    return (F.size(items) == 2) & (
        F.try_variant_get(wrapped, "$[1]", "string") == F.lit(sentinel)
    )


def single_json_value(reply: Column) -> Column:
    """True when ``reply`` is exactly one JSON value (never null)."""
    ok = F.try_parse_json(reply).isNotNull()
    for s in _SENTINELS:
        ok = ok & _closes(reply, s)
    return F.coalesce(ok, F.lit(False))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith(
        "DECIMAL"
    )


def _lax_number(v: Column, string_shape: str) -> Column:
    """The value as a double: numbers as they are, booleans 1/0, strings of
    ``string_shape``; null for anything else."""
    kind = _kind(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(kind == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), 1.0).otherwise(0.0))
        .when(
            kind == "STRING",
            F.when(
                text.rlike(string_shape),
                F.regexp_replace(text, f"{SPACE}|_", "").cast("double"),
            ),
        )
        .when(_is_number(kind), F.try_variant_get(v, "$", "double"))
    )


def reply_fields(reply: Column) -> Column:
    """The reply's top-level object as map<string, variant>; null unless the
    reply parses as a JSON object."""
    return F.try_variant_get(F.try_parse_json(reply), "$", "map<string,variant>")


def parsed_answer(reply: Column, fields: Column | None = None) -> dict[str, Column]:
    """Columns of a parsed reply: ``json_ok``, ``schema_ok`` and the five
    fields (meaningful only when both checks hold).  Pass ``fields`` (a
    column holding ``reply_fields(reply)``) to parse each reply only once."""
    if fields is None:
        fields = reply_fields(reply)
    keys_ok = F.array_sort(F.map_keys(fields)) == F.array(*[F.lit(k) for k in ANSWER_KEYS])
    texts_ok = F.lit(True)
    for k in ("sensitivity", "category", "rationale"):
        texts_ok = texts_ok & (_kind(fields[k]) == "STRING")
    risk = _lax_number(fields["risk_score"], _INTEGER)
    confidence = _lax_number(fields["confidence"], _NUMERIC)
    risk_ok = (risk == F.floor(risk)) & (risk >= 0) & (risk <= 100)
    conf_ok = (confidence >= 0) & (confidence <= 1)
    schema_ok = F.coalesce(
        fields.isNotNull() & keys_ok & texts_ok & risk_ok & conf_ok, F.lit(False)
    )
    return {
        "json_ok": single_json_value(reply),
        "schema_ok": schema_ok,
        "sensitivity": F.try_variant_get(fields["sensitivity"], "$", "string"),
        "category": F.try_variant_get(fields["category"], "$", "string"),
        "risk_score": risk.cast("int"),
        "confidence": confidence,
        "rationale": F.try_variant_get(fields["rationale"], "$", "string"),
    }
