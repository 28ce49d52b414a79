"""Text files read one sample per line.

Line boundaries are those of Unicode text: \\n, \\r\\n, \\r, U+000B, U+000C,
U+001C, U+001D, U+001E, U+0085, U+2028 and U+2029.  Spark's line reader only
knows \\n and \\r, so each file is read whole (one task per file) and split with
a regex; lines are stripped of Unicode white space and blank ones dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.functions.regex import SPACE

LINE_BREAK = "\\r\\n|[\\n\\r\\x{0B}\\x{0C}\\x{1C}\\x{1D}\\x{1E}\\x{85}\\x{2028}\\x{2029}]"


def read_lines(spark: SparkSession, path: str, compressed: bool = True) -> DataFrame:
    """(file, line_no, line) for the kept lines of every text file under ``path``;
    partition columns of the folder layout are kept.

    If no file is ``compressed``, many small ones are read in half the time."""
    if compressed:
        files = spark.read.text(path, wholetext=True)
    else:
        files = spark.read.format("binaryFile").load(path).withColumn("value", F.col("content").cast("string"))
        files = files.drop("path", "modificationTime", "length", "content")
    files = files.withColumn("file", F.input_file_name())
    stripped = F.transform(
        F.split(F.col("value"), LINE_BREAK, -1),
        lambda x: F.regexp_replace(x, f"^{SPACE}+|{SPACE}+$", ""),
    )
    kept = F.filter(stripped, lambda x: x != "")
    others = [c for c in files.columns if c not in ("value",)]
    return files.select(*others, F.posexplode(kept).alias("pos", "line")).select(
        *others, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
