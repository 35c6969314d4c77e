"""The operators of this subpackage as jobs over a folder of tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality, toxic) as Parquet. The jobs in the second part are the stages of the
corpus pipeline: they take the documents as a DataFrame and return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.llm import (extraction, filteraudit, leakage, licenses, manifest, packing, quality, repeats, setjoin,
                          simhash, tokenstore, urlrules, webarchive)
from millgain.llm.tokens import tokenizer_path
from millgain.sources.store import materialize, new_run_dir

#: Site rules of the URL job, with the verdict of each; unwanted words block where none of them fits.
SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

#: Bytes from which a repeated passage is removed from training documents: some forty words.
PASSAGE_BYTES = 200


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how much of its text repeats passages of 400 bytes or more, and a digest of the rest."""
    cleaned = repeats.report_repeats(_table(spark, tables, "documents"))
    return cleaned.select("row.doc_id", "result.n_bytes", "result.n_removed", "result.n_spans", "result.kept_sha256")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest doc_id of its group of near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, tables, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the size of its set of five-word runs and the smallest doc_id of its group of similar documents."""
    groups = setjoin.similar_documents(_table(spark, tables, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in each document, with the share of the notice found and the words before it."""
    return licenses.find_licenses(_table(spark, tables, "documents")).withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of each page's URL."""
    rules = [*(urlrules.site_rule(site, verdict) for site, verdict in SITES.items()), *urlrules.unwanted_hosts()]
    return urlrules.judge_urls(_table(spark, tables, "pages"), rules).select("row.page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each page."""
    texts = extraction.extract_text(_table(spark, tables, "pages"))
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to a new store, and describe each document as read back from it."""
    path = new_run_dir(spark, "token-store")
    tokenstore.write(_table(spark, tables, "documents"), path, tokenizer_path())
    return tokenstore.read(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens",
                                               F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to new WARC packages, and describe each record as read back from them."""
    pages = _table(spark, tables, "pages")
    packages = materialize(webarchive.write(pages, new_run_dir(spark, "web-archive")), "web-archive-packages")
    kind = pages.schema["page_id"].dataType
    return webarchive.read(spark, packages).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of a document in the packed sequences of 2048 token ids, with a checksum of its ids."""
    return packed_documents(spark, _table(spark, tables, "documents"), tables)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items found in each document, with their BM25 share and the overlap of question and answer."""
    found = leakage.leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the counts that the quality rules use and whether it is kept."""
    judged = quality.judge(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    return judged.select(F.col("id").alias("doc_id"), *quality.COUNTS, "base_failed", "kept")


def received_documents(docs: DataFrame) -> DataFrame:
    """Check ``received_text`` of each document against the Merkle manifest of the documents as sent."""
    checked = manifest.check_received(docs, ("doc_id", "source", "lang", "n_chars", "text"), {"text": "received_text"})
    return checked.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root",
                          manifest.witness_digest(F.col("witness")).alias("proof_sha256"), "folded_root", "verified")


def filter_orders(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five document filters removes in every order of them, per source."""
    return filteraudit.filter_audit(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs, _table(spark, tables, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of a few sentences that repeat; characters cut in half go, and emptied documents too."""
    cleaned = repeats.clean_documents(docs, length=PASSAGE_BYTES)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def documents_without_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return leakage.without_leaks(docs, _table(spark, tables, "benchmark"))


def packed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids packed into sequences of 2048, one row per piece."""
    pieces = packing.pack(docs, tokenizer_path())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
