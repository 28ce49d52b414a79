"""JSON Lines: a strict loader and a results writer that keeps every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.functions.regex import SPACE
from shroud.functions.replies import last_key_wins, single_json_value


class MalformedJsonLines(ValueError):
    """A JSON Lines input holds a line that is not one JSON object."""


def load_strict(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Read JSON Lines, skipping blank lines; fail if any other line is not
    exactly one JSON object.  String ``fields`` are returned exactly as written."""
    with last_key_wins(spark):
        lines = spark.read.text(path).where(~F.col("value").rlike(f"^{SPACE}*$"))
        v = F.try_parse_json(F.col("value"))
        ok = single_json_value(F.col("value")) & F.schema_of_variant(v).startswith("OBJECT")
        bad = lines.where(~ok).count()
        if bad:
            raise MalformedJsonLines(f"{bad} lines of {path} are not JSON objects")
        return lines.select(
            *[F.try_variant_get(v, f"$.{f}", "string").alias(f) for f in fields]
        )


def write_jsonl(df: DataFrame, path: str) -> None:
    """One object per row with every column as a key, nulls written as null."""
    df.write.option("ignoreNullFields", "false").json(path)


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines with a declared schema, adding ``n_keys`` per line."""
    lines = spark.read.text(path)
    parsed = F.from_json(F.col("value"), schema)
    keys = F.size(F.json_object_keys(F.col("value"))).cast("int")
    return lines.select(parsed.alias("r"), keys.alias("n_keys")).select("r.*", "n_keys")
