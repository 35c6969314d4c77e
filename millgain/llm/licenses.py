"""Licence notices in documents, found by MinHash bands over text windows.

A notice counts as found when at least the share ``containment`` of its
five-word shingles occurs in a window of the text. Case and punctuation do not
count, and a notice of fewer than five words has one shingle of all its words.

Windows overlap by half and are at least twice as long as a notice of their
class, so every notice lies within one. Each window has one MinHash per band; a
notice that fills a quarter of its window shares a band with probability
``1 - 0.75 ** bands``, above 0.9999 at the default 36 bands. Shared bands fetch
the candidate notices, and exact shingle containment verifies them. Windows
without a single shingle of any notice cannot contain one and get no MinHash.

Only built-in column expressions are used. Null and empty texts have no
notices. Each row is searched by itself, and rows with equal ids give one result
together. Other columns of the documents are not read. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgain.llm.notices import NOTICES

SHINGLE = 5

#: Bytes of indexed notices up to which every task gets a copy of them; more are shuffled.
COPIED_BYTES = 64 << 20


def _shingles(text: Column) -> list[tuple[str, Column]]:
    """Steps from a text to its shingle hashes; each names a column and builds on the one before."""
    words = F.split(F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+", " ")), " ")

    def paired(left: str, right: str, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, shift + 1, F.size(right)), lambda a, b: F.xxhash64(a, b))

    return [("_words", F.filter(words, lambda w: w != "")),
            ("_one", F.transform("_words", lambda w: F.xxhash64(w))),
            ("_two", paired("_one", "_one", 1)),
            ("_four", paired("_two", "_two", 2)),
            ("_five", paired("_four", "_one", SHINGLE - 1)),
            ("shingles", F.when(F.size("_words") >= SHINGLE, F.slice("_five", 1, F.size("_words") - SHINGLE + 1))
             .when(F.size("_words") > 0, F.slice("_five", 1, 1)).otherwise(F.array().cast("array<bigint>")))]


def with_shingles(df: DataFrame, text: Column) -> DataFrame:
    """``df`` with the array ``shingles`` of five-word shingle hashes."""
    columns = df.columns
    for name, value in _shingles(text):
        df = df.withColumn(name, value)
    return df.select(*columns, "shingles")


def _minhashes(shingles: Column, bands: int) -> Column:
    """One MinHash per band, tagged with the band's number."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda band: F.xxhash64(
        band, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))))


def find_licenses(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", containment: float = 0.8, bands: int = 36) -> DataFrame:
    """One row per document and licence: id, license, containment, first_word (words before the notice)."""
    spark = docs.sparkSession
    listed = spark.createDataFrame([(name, text) for name, texts in notices.items() for text in texts],
                                   "license string, notice string")
    templates = with_shingles(listed, F.col("notice")).select(
        "license", F.array_distinct("shingles").alias("of_notice")).filter(F.size("of_notice") > 0)
    rows = templates.collect()  # as many as the given notices
    if not rows:
        raise ValueError("no notice has any words")
    known = sorted({s for row in rows for s in row["of_notice"]})
    widths = sorted({2 << (len(row["of_notice"]) - 1).bit_length() for row in rows})

    texts = with_shingles(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")), F.col("text"))
    hits = F.filter(F.transform("shingles", lambda s, at: F.when(s.isin(known), at)), lambda at: at.isNotNull())
    texts = texts.withColumn("hits", hits)

    def of_width(width: int) -> Column:
        """The windows that hold a hit; they start at every multiple of half their width."""
        half = width // 2
        later = F.transform("hits", lambda at: F.floor(at / half).cast("int"))
        numbers = F.array_distinct(F.concat(later, F.filter(F.transform(later, lambda n: n - 1), lambda n: n >= 0)))
        return F.transform(numbers, lambda n: F.struct(
            F.lit(width).alias("width"), F.greatest((n - 1) * half + 1, F.lit(1)).alias("from"),
            F.slice("shingles", n * half + 1, width).alias("part"),
            F.slice("shingles", F.greatest((n - 1) * half + 1, F.lit(1)), 2 * width).alias("near")))

    # An outer explode, as Spark would derive a filter from an inner one and compute the shingles a second time for it.
    windows = texts.select("id", F.explode_outer(F.when(
        F.size("hits") > 0, F.concat(*map(of_width, widths)))).alias("window")).filter("window is not null")
    hashed = windows.select("id", "window.*").withColumn("band", F.explode(_minhashes(F.col("part"), bands)))
    indexed = templates.withColumn("of_width", (2 * F.pow(2, F.ceil(F.log2(F.size("of_notice"))))).cast("int")) \
        .withColumn("of_band", F.explode(_minhashes(F.col("of_notice"), bands)))
    if bands * sum(8 * len(row["of_notice"]) + 64 for row in rows) <= COPIED_BYTES:
        indexed = F.broadcast(indexed)
    candidates = hashed.join(indexed, (hashed["band"] == indexed["of_band"])
                             & (hashed["width"] == indexed["of_width"]))
    common = F.array_intersect("near", "of_notice")

    def word_of(shingle: int) -> Column:
        return F.col("from") + F.array_position("near", F.element_at(common, shingle)) - 2

    found = candidates.select(
        "id", "license", (F.size(common) / F.size("of_notice")).alias("containment"), word_of(1).alias("first_word"),
        word_of(-1).alias("last")).filter(F.col("containment") >= containment).distinct()
    # Notices that differ in a few words match at one place, with a common start or end; the best match there decides.
    for place in ("first_word", "last"):
        found = found.withColumn(f"best_{place}", F.max("containment").over(Window.partitionBy("id", place)))
    return (found.filter("containment = best_first_word and containment = best_last").groupBy("id", "license")
            .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")))
