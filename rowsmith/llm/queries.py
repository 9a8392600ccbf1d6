"""One function per corpus query: each applies an operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import (
    bpe,
    chats,
    decontaminate,
    filters,
    language,
    licences,
    negatives,
    neighbours,
    personal,
    quality,
    similar,
    simhash,
    urls,
)
from rowsmith.llm.storage import small_batches, stored
from rowsmith.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document: how many, and digests of the ids and of the decoded bytes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs)
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the words and benchmark items that ten-word passages share."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, tables_dir, "benchmark"))
    shared = found.select("doc_id", "passages.*")
    return shared.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, with the places of the names."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = licences.scan_licences(docs).select("doc_id", "licences.*")
    starts, names = F.col("places.start"), F.array_sort(F.array_distinct("places.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(names, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def _held_out(parts: int, remainder: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == remainder


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = stored(quality.add_statistics(docs).select("doc_id", "statistics"), "statistics")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(rows.where(~_held_out(3, 1)).join(labels, "doc_id"))
    scored = quality.add_score(rows, model)
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~_held_out(4, 2)))
    found = language.add_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), "language.score")


def _listed(spans: str) -> Column:
    """Spans as text: kind, start and end of each, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal.find_personal(docs, personal.train(docs)).select("doc_id", "personal.*")
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar.similar_groups(_table(spark, tables_dir, "documents"), words=3, percent=90)


#: Verdicts on hosts and the beginnings of their paths.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
             ("allow", "org/fr/")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every page, by its url."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "judged.*")


def repaired_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with a legal order of roles, ready to join into one text."""
    return chats.repair_chats(_table(spark, tables_dir, "conversations"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    failed = filters.failed_filters(_table(spark, tables_dir, "documents"))
    labels = _table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filters.interactions(failed, labels)


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 64-bit fingerprint of every document, and groups that differ in at most two bits."""
    return simhash.near_copies(_table(spark, tables_dir, "documents"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of other labels that lie nearly as close to every fiftieth vector as its own label.

    Components are rounded down to multiples of 1/256, so scores are whole numbers. Every seventh
    vector counts under the next label.
    """
    vectors = _table(spark, tables_dir, "embeddings")
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.where(finite).select("vec_id", label.alias("label"),
                                        F.transform(value, lambda x: F.floor(256 * x)).alias("vector"))
    return negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)
