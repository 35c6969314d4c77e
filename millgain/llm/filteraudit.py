"""What each of several document filters removes, in every order in which they could run.

A filter that runs late looks useless if an earlier one has removed the same
documents. The audit counts, for every order of the filters and every step,
what the step removes, what it would have removed had it come first, and which
good and toxic documents go with it. The Shapley figure of a filter sums its
removals over all orders, whatever the order of the row.

Copies are found by an existential self-join: a document fails when a row with
the same text hash, exactly the same text and a smaller id exists. Its ids are
united with the failures of the other filters, and the documents are counted by
combination of failed filters. All orders follow from those few counts, so the
documents are read once for the rules and once for the copies.

Null texts are empty texts, and copies of one another. Rows without an id are
never copies of a smaller id. An exact repeat of a row is a document of its
own; having the same id, it does not make the other a copy. A null part is the
empty string. Of several labels for one id the highest counts; documents
without labels are neither good nor toxic. Other columns are ignored, whatever
their names. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.llm.buffers import packed_rows
from millgain.llm.quality import SPACE
from millgain.sources.store import materialize

#: Failure conditions by filter name, over the columns ``text``, ``n_words`` and ``n_distinct``.
RULES: dict[str, Callable[[], Column]] = {
    "A": lambda: F.col("n_words") < 200,
    "B": lambda: 100 * F.col("n_distinct") < 50 * F.col("n_words"),
    "C": lambda: 100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"),
    "D": lambda: F.col("text").rlike("[#$%&*|]"),
}
#: Name of the filter that removes copies of documents with a smaller id.
COPIES = "E"

#: The same audit for the rules above, order by order, over the tables documents and labels.
FILTER_AUDIT_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents),
failures AS (
    SELECT doc_id, part,
           CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN min(doc_id) OVER (PARTITION BY body) < doc_id THEN 'E' ELSE '' END AS failed
    FROM words),
known AS (
    SELECT doc_id, max((quality = 1)::INT) AS good, max((toxic = 1)::INT) AS toxic FROM labels GROUP BY doc_id),
combinations AS (
    SELECT part, failed, count(*) AS docs, coalesce(sum(good), 0) AS good, coalesce(sum(toxic), 0) AS toxic
    FROM failures LEFT JOIN known USING (doc_id) GROUP BY part, failed),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
judged AS (
    SELECT part, filter_order, step, docs, good, toxic, failed, substr(filter_order, step, 1) AS filter,
           contains(failed, substr(filter_order, step, 1)) AS fails,
           step > 1 AND list_has_any(string_split(left(filter_order, step - 1), ''), string_split(failed, '')) AS gone
    FROM combinations, steps),
counted AS (
    SELECT part, filter_order, step, filter,
           sum(CASE WHEN NOT gone AND NOT fails THEN docs ELSE 0 END)::BIGINT AS kept,
           sum(CASE WHEN NOT gone AND fails THEN docs ELSE 0 END)::BIGINT AS removed,
           sum(CASE WHEN gone AND fails THEN docs ELSE 0 END)::BIGINT AS redundant,
           sum(CASE WHEN failed = filter THEN docs ELSE 0 END)::BIGINT AS unique_fails,
           sum(CASE WHEN NOT gone AND fails THEN good ELSE 0 END)::BIGINT AS good_lost,
           sum(CASE WHEN NOT gone AND fails THEN toxic ELSE 0 END)::BIGINT AS toxic_lost
    FROM judged GROUP BY part, filter_order, step, filter)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM counted
"""


def copies_of_smaller_ids(texts: DataFrame) -> DataFrame:
    """The id, row_key and part of every row of ``texts`` whose text a smaller id has too."""
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    repeated = materialize(hashed.groupBy("text_hash").count().filter("count > 1").select("text_hash"), "audit-hashes")
    alike = hashed.join(repeated, "text_hash", "left_semi")
    # One row per distinct text is enough to know whether a smaller id exists, however many copies there are.
    others = alike.groupBy("text_hash", "text").agg(F.min("id").alias("smaller_id")).select(
        F.col("text_hash").alias("other_hash"), F.col("text").alias("other_text"), "smaller_id")
    return alike.join(others, (F.col("text_hash") == F.col("other_hash")) & (F.col("text") == F.col("other_text"))
                      & (F.col("smaller_id") < F.col("id")), "left_semi").select("id", "row_key", "part").distinct()


def failure_combinations(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         part_col: str = "source") -> DataFrame:
    """Documents per part and combination of failed filters: (part, failed, docs, good, toxic).

    Bit i of ``failed`` stands for the i-th filter of :data:`RULES`, and the next one for :data:`COPIES`.
    """
    packed = packed_rows(docs, id_col, text_col)
    texts = packed.select("id", "row_key", F.coalesce(packed["row"][part_col].cast("string"), F.lit("")).alias("part"),
                          F.coalesce(packed["row"][text_col], F.lit("")).alias("text"))
    words = texts.withColumn("words", F.split(F.btrim("text", F.lit(SPACE)), "[\\x20\\x09-\\x0D]+"))
    counted = words.withColumns({
        "n_words": F.when(F.element_at("words", 1) == "", 0).otherwise(F.size("words")),
        "n_distinct": F.size(F.array_distinct("words"))})
    failed = reduce(Column.bitwiseOR, [F.when(rule(), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())])
    by_rule = counted.select("id", "row_key", "part", failed.alias("failed"), F.lit(1).alias("docs"))
    copies = copies_of_smaller_ids(texts).withColumns({"failed": F.lit(1 << len(RULES)), "docs": F.lit(0)})
    # Exact repeats of a row share all failures, so they travel as one row with their number.
    per_row = by_rule.unionByName(copies).groupBy("id", "row_key", "part").agg(
        F.bit_or("failed").alias("failed"), F.sum("docs").alias("docs"))

    known = labels.groupBy(labels[id_col].alias("label_id")).agg(
        F.max((labels["quality"] == 1).cast("int")).alias("good"), F.max((labels["toxic"] == 1).cast("int")).alias("toxic"))
    return per_row.join(known, per_row["id"] == known["label_id"], "left").groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"), *(F.sum(F.col("docs") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")))


def filter_audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 part_col: str = "source") -> DataFrame:
    """One row per part, order of the filters and step.

    ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went earlier; ``unique_fails`` fail
    no other filter. ``good_lost`` and ``toxic_lost`` are among the removed.
    """
    names = "".join([*RULES, COPIES])
    orders = ",".join(map("".join, permutations(names)))
    combinations = materialize(failure_combinations(docs, labels, id_col, text_col, part_col), "audit-combinations")
    steps = (combinations.withColumn("filter_order", F.explode(F.split(F.lit(orders), ",")))
             .withColumn("step", F.explode(F.array(*[F.lit(i + 1) for i in range(len(names))]))))

    def bits(chosen: Callable[[Column], Column]) -> Column:
        return sum((F.when(chosen(F.instr("filter_order", name)), 1 << i).otherwise(0) for i, name in enumerate(names)),
                   F.lit(0))

    steps = steps.withColumns({"filter": bits(lambda place: place == F.col("step")),
                               "earlier": bits(lambda place: place < F.col("step"))})
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0

    def total(of: Column | str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(of) if isinstance(of, str) else of).otherwise(0)).cast("long")

    # A filter is the first of a document's n failed ones in one n-th of all orders.
    share = F.expr(f"docs * {factorial(len(names))} div bit_count(failed)")
    return steps.groupBy("part", "filter_order", "step").agg(
        total("docs", ~gone & ~fails).alias("kept"), total("docs", ~gone & fails).alias("removed"),
        total("docs", gone & fails).alias("redundant"), total("docs", F.col("failed") == F.col("filter")).alias("unique_fails"),
        total("good", ~gone & fails).alias("good_lost"), total("toxic", ~gone & fails).alias("toxic_lost"),
        total(share, fails).alias("shapley"))
