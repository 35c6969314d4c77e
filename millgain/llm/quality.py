"""Quality rules whose thresholds bound the share of good documents they reject.

Each document gets counts of words, symbols, repeated lines and repeated
eight-word windows. Two fixed base rules reject texts that are very short or
mostly repetition. Further rules reject documents that lie above a cutoff in a
measure, such as symbols per word. The cutoffs come from labelled documents:

- Per stratum (the language, say) and measure, cutoffs are tried from the
  loosest on. A cutoff is certified while the exact binomial test rejects, on
  the labelled good documents, that its false-rejection rate exceeds the
  allowed one. Testing in this fixed order needs no correction within a chain;
  the confidence is divided among all chains (Bonferroni), and the allowed rate
  among the measures. All certified cutoffs therefore hold together.
- Among the certified cutoffs, the one that rejects most bad documents, net of
  good ones, is used; of equal ones the loosest.
- A stratum with too few labels for any certificate gets no cutoff, so only the
  base rules apply there.

Everything runs as built-in column expressions. Null texts have no words and
fail the base rules. Null strata form a stratum of their own. Documents with no
label are judged but not used to fit. Of several labels for one document the
lowest counts. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgain.llm.buffers import packed_rows, same_row
from millgain.sources.store import materialize

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words of a window whose repetition counts.
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Measures that may reject a document when they are high.
MEASURES = {
    "symbols": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_words",
    "long_words": "word_chars / n_words",
}


def text_counts(df: DataFrame, text: Column) -> DataFrame:
    """``df`` with the columns of :data:`COUNTS` for ``text``, which may be null."""
    kept = df.columns
    df = df.withColumn("_text", F.coalesce(text, F.lit("")))
    df = df.withColumn("_words", F.split(F.btrim("_text", F.lit(SPACE)), "[\\x20\\x09-\\x0D]+"))
    df = df.withColumns({
        "n_words": F.when(F.element_at("_words", 1) == "", 0).otherwise(F.size("_words")).cast("long"),
        "word_chars": F.aggregate("_words", F.lit(0).cast("long"), lambda total, w: total + F.length(w)),
        "n_symbols": F.regexp_count("_text", F.lit(f"[{SYMBOLS}]")).cast("long"),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    # Hashes of 2, 4 and 8 consecutive words, each from two of half the length; the incomplete ones at the end go.
    for width in (1, 2, 4):
        df = df.withColumn("_hashes", F.zip_with("_hashes", F.slice("_hashes", width + 1, F.size("_hashes")),
                                                 lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn("_hashes", F.slice("_hashes", 1, F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)).cast("int")))
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("_at", F.sort_array(F.array_distinct(F.flatten(F.zip_with(
        "_sorted", F.slice("_sorted", 2, F.size("_sorted")),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))))
    # A repeated window covers its words up to the start of the next repeated one.
    covered = F.aggregate(
        F.zip_with("_at", F.slice("_at", 2, F.size("_at")), lambda a, b: F.least(b - a, F.lit(WINDOW))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return df.select(*kept, "n_words", "word_chars", "n_symbols",
                     (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                     F.coalesce(F.when(F.col("_sorted").isNotNull(), covered), F.lit(0)).cast("long")
                     .alias("n_repeat_words"))


def base_failed() -> Column:
    """Fewer than 20 words, or more than 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _level(measure: str) -> Column:
    """A measure on a scale of quarter powers of two, so that there are few cutoffs to try; zero has no level."""
    value = F.expr(measure)
    return F.when(value > 0, F.ceil(4 * F.log2(value)).cast("int"))


def binomial_tail(k: Column, n: Column, rate: Column) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials, summed exactly in logarithms; 1 from the mean on."""
    first = n * F.log1p(-rate)

    def step(state: Column, j: Column) -> Column:
        term = state["term"] + F.log((n - j + 1) / j) + F.log(rate / (1 - rate))
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    counts = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    summed = F.aggregate(counts, F.struct(first.alias("term"), first.alias("total")), step,
                         lambda state: F.exp(state["total"]))
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(summed)


def certified_cutoffs(labelled: DataFrame, false_rejection: float, confidence: float, cost: float) -> DataFrame:
    """Cutoff level per stratum and measure, as (stratum, limits: map of measure to level).

    ``labelled`` has a stratum, a boolean ``good`` and the counts. ``cost`` is
    the number of bad documents that must go for each good one lost.
    """
    levels = labelled.select("stratum", "good", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), _level(of).alias("level")) for name, of in MEASURES.items()])).alias("m")
    ).select("stratum", "good", "m.*")
    steps = levels.groupBy("stratum", "measure", "level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    chain = Window.partitionBy("stratum", "measure")
    above = chain.orderBy(F.desc_nulls_last("level")).rowsBetween(Window.unboundedPreceding, -1)
    tried = steps.select(
        "stratum", "measure", "level", F.sum("good").over(chain).alias("n"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("lost"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("caught"))
    chains = F.lit(len(MEASURES)) * F.size(F.collect_set("stratum").over(Window.partitionBy("measure")))
    tested = tried.withColumn("chains", chains).withColumn("tail", binomial_tail(
        F.col("lost"), F.col("n"), F.lit(false_rejection / len(MEASURES))))
    best = tested.filter((F.col("tail") <= (1 - confidence) / F.col("chains")) & (F.col("caught") > 0)
                         & F.col("level").isNotNull()).groupBy("stratum", "measure").agg(
        F.max_by("level", F.struct(F.col("caught") - cost * F.col("lost"), "level")).alias("level"),
        F.max(F.col("caught") - cost * F.col("lost")).alias("net")).filter("net > 0")
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "level"))).alias("limits"))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str = "lang", good_col: str = "quality", false_rejection: float = 0.02,
          confidence: float = 0.95, cost: float = 10.0) -> DataFrame:
    """One row per document: id, row_key, stratum, the counts, base_failed and kept.

    With the given confidence, in no stratum do the fitted cutoffs reject more
    than the share ``false_rejection`` of the good documents.
    """
    packed = packed_rows(docs, id_col, text_col)
    packed = packed.withColumn("stratum", F.coalesce(packed["row"][stratum_col].cast("string"), F.lit("")))
    counted = materialize(text_counts(packed, packed["row"][text_col]).drop("row")
                          .withColumn("base_failed", base_failed()), "quality-counts")
    known = (labels.select(labels[id_col].alias("label_id"), labels[good_col].alias("good")).filter("good is not null")
             .groupBy("label_id").agg((F.min("good") > 0).alias("good")))
    limits = certified_cutoffs(counted.filter("not base_failed").join(known, counted["id"] == known["label_id"]),
                               false_rejection, confidence, cost)
    judged = counted.join(limits, "stratum", "left")
    fits = F.lit(True)
    for name, of in MEASURES.items():
        fits = fits & F.coalesce(_level(of) <= F.col("limits")[name], F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & fits).drop("limits")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, unchanged."""
    kept = judge(docs, labels, id_col, text_col, **rules).filter("kept").select("id", "row_key").distinct()
    packed = packed_rows(docs, id_col, text_col)
    return packed.join(kept, same_row(packed, kept), "left_semi").select("row.*")
