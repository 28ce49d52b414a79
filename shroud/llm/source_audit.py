"""How the words of each source differ from its language and from its other sources.

A term's weight in a source depends only on how often it occurs there, and in the
language.  Many terms share these two counts, so they are gathered in cells: a cell
is weighed once, cells are ranked, and only the best are opened to name their terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shroud.llm.tables import read, written

PARTS = 1_000_000_000  # shares are whole numbers of these parts
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
HELD_TERMS = 500_000  # terms that a task counts before it hands them on
HELD_SHARES = 2_000_000  # shares that a task compares at once

# bytes of UTF-8: letters in lower case and all beyond ASCII stay, others part terms
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in each group of a task's documents, and in how many."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    held = 0
    for batch in batches:
        langs, sources, texts = batch.columns
        for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts):
            terms = text.as_py().translate(TERM_BYTES).split()
            counts, documents = groups[lang, source]
            held -= len(counts)
            counts.update(terms)
            documents.update(set(terms))
            held += len(counts)
            if held > HELD_TERMS:
                yield from as_batches(groups)
                groups.clear()
                held = 0
    yield from as_batches(groups)


def as_batches(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (counts, documents) in groups.items():
        size = len(counts)
        columns = [
            pa.array([lang] * size, pa.string()),
            pa.array([source] * size, pa.string()),
            pa.array(list(counts), pa.binary()).cast(pa.string()),
            pa.array(list(counts.values()), pa.int64()),
            pa.array([documents[t] for t in counts], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])


def share(count: Column, total: Column, kinds: Column) -> Column:
    """A term's smoothed share of ``total`` occurrences of ``kinds`` terms, in parts, from 1."""
    exact = lambda c: c.cast("decimal(20,0)")
    return 1 + F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * exact(count + 1), exact(total + kinds))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays, by long division in steps that stay within 64 bits."""
    rest, parts = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        parts = parts * 1000 + rest // totals
        rest %= totals
    return parts + 1


def divergence(docs: DataFrame, top: int = TOP_TERMS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """What sets each source apart: ``lang, source, part, item, value, rank``.

    Terms are runs of letters and characters beyond ASCII, only A-Z lower-cased.
    Each language keeps those in at least ``least_documents`` of its documents.
    Part ``pair`` ranks the other sources of the language by how far the source is
    from them, over all kept terms; part ``term`` names the ``top`` terms that the
    source uses more than its language does.  Ties go by item in UTF-8 order.

    ``docs`` has ``text, lang, source``; nulls count as empty strings, and other
    columns are not read.  Repeated rows count each.  A source without terms has
    its pairs only; an empty table gives no rows.

    The sources of each language, whose pairs are in the result, are sent to all tasks.
    """
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = filled.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count_terms, "lang string, source string, term string, count long, documents long"
    )
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("count").alias("total"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("found")
    )
    kept = written(by_term.filter(F.col("documents") >= least_documents).drop("documents"), "terms")

    of_lang = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("total").alias("lang_size"))
    of_source = kept.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("count").alias("size"))
    groups = written(
        filled.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").fillna(0), "groups"
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(kept, groups).withColumn("rank", F.row_number().over(ranked))
    terms = leading_terms(kept, groups, top).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
    named = lambda part, df: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return named("pair", pairs).union(named("term", terms))


def leading_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that each source uses more than its language, down to the value
    that the ``top``-th of them has: ``lang, source, item, value``."""
    found = kept.select("lang", "term", "total", F.inline("found"))
    cells = found.groupBy("lang", "source", "count", "total").agg(F.count("*").alias("terms")).join(groups, ["lang", "source"])
    weighed = cells.select(
        "lang", "source", "count", "total", "terms",
        share(F.col("count"), F.col("size"), F.col("kinds")).alias("p"),
        share(F.col("total"), F.col("lang_size"), F.col("kinds")).alias("q"),
    ).filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q")).drop("p", "q")
    weighed = written(weighed, "cells")
    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = weighed.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    values = values.withColumn("_place", F.row_number().over(falling)).filter(F.col("_place") <= top)
    before = F.coalesce(F.sum("terms").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    best = values.withColumn("_before", before).filter(F.col("_before") < top).select("lang", "source", "value")
    opened = weighed.join(best, ["lang", "source", "value"]).drop("terms")
    return found.join(opened, ["lang", "source", "count", "total"]).select("lang", "source", F.col("term").alias("item"), "value")


def source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """How far each source is from each other one of its language:
    ``lang, source, item, value``."""
    sizes: dict[str, list[tuple[str, int]]] = defaultdict(list)
    for g in groups.collect():
        sizes[g["lang"]].append((g["source"], g["size"] + g["kinds"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(s), len(s)), "i8") for lang, s in sizes.items()}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                names, totals = zip(*sizes[lang])
                rows = batch.filter(pc.equal(batch.column("lang"), lang)).column("found")
                step = max(1, HELD_SHARES // len(names))
                for at in range(0, len(rows), step):
                    sums[lang] += distances(rows.slice(at, step), pa.array(names), np.array(totals))
        for lang, values in sums.items():
            names = [name for name, _ in sizes[lang]]
            a, b = np.nonzero(values)
            columns = [[lang] * len(a), [names[i] for i in a], [names[i] for i in b]]
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.string()) for c in columns], pa.array(values[a, b])], ["lang", "source", "item", "value"])

    found = kept.select("lang", "found").mapInArrow(compare, "lang string, source string, item string, value long")
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").filter("source != item")
    summed = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return pairs.join(summed, ["lang", "source", "item"], "left").fillna(0, ["value"])


def distances(found: pa.ListArray, names: pa.Array, totals: np.ndarray) -> np.ndarray:
    """What some terms add to the distance of each source (row) from each other."""
    entries = found.flatten()
    counts = np.zeros((len(found), len(names)), "i8")
    at = np.repeat(np.arange(len(found)), pc.list_value_length(found).to_numpy())
    counts[at, pc.index_in(entries.field("source"), names).to_numpy()] = entries.field("count").to_numpy()
    p = shares(counts, totals)
    return np.stack([((p - q[:, None]) ** 2 // q[:, None]).sum(0) for q in p.T], axis=1)


def audit_documents(spark: SparkSession, base: str) -> DataFrame:
    """What sets the sources of the documents apart, in each language."""
    return divergence(read(spark, base, "documents", "text", "lang", "source"))


# the same result by one row for each term and group, without cells
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x60\x7B-\x7F]+') AS terms
  FROM documents
), words AS (
  SELECT doc, lang, source, unnest(terms) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*) AS total FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), langs AS (
  SELECT lang, count(*) AS kinds, sum(total) AS lang_size FROM kept GROUP BY lang
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY lang, source, term
), sources AS (
  SELECT lang, source, coalesce(any_value(kinds), 0) AS kinds, coalesce(any_value(lang_size), 0) AS lang_size, coalesce(any_value(size), 0) AS size
  FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN langs USING (lang)
    LEFT JOIN (SELECT lang, source, sum(n) AS size FROM counts GROUP BY lang, source) USING (lang, source)
  GROUP BY lang, source
), shares AS (
  SELECT s.lang, s.source, k.term, coalesce(n, 0) AS n,
    1 + 1000000000 * (coalesce(n, 0) + 1)::HUGEINT // (size + kinds)::HUGEINT AS p,
    1 + 1000000000 * (total + 1)::HUGEINT // (lang_size + kinds)::HUGEINT AS q
  FROM sources s JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term
), items AS (
  SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // q AS value FROM shares WHERE n > 0 AND p > q
  UNION ALL
  SELECT a.lang, a.source, 'pair', b.source, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0)
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  WHERE x.term IS NULL OR y.term IS NOT NULL
  GROUP BY a.lang, a.source, b.source
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM items
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 200
"""
