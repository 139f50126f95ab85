"""Corpus jobs of (spark, data_dir): each applies one operator of this package to a whole table and returns one row per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostalytics.llm import bpe, chat, exact_dedup, licenses, line_dedup, mixing, pii, secrets, simhash, topk, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most three bits."""
    groups = simhash.near_groups(_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), fingerprint.alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document with a lexicon learned from the labels outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.score(F.col("text"), learned_lexicon(spark, data_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def learned_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    labels = _table(spark, data_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.learn(_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes from each document."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.mix(_table(spark, data_dir, "documents")).select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents of equal text; the one with the largest id stays."""
    groups = exact_dedup.copy_groups(_table(spark, data_dir, "documents"), keep="largest")
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its tokens again, and digest both."""
    rows = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), bpe.share_vocabulary(spark), round_trip=True)
    return rows.select("doc.doc_id", (F.octet_length("packed") / 4).cast("long").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def _spans(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_digest(docs: DataFrame, found: Column, kinds: tuple[str, ...]) -> DataFrame:
    """Per document the number of spans of each given kind, a digest of those spans, and all spans."""
    rows = docs.select("doc_id", found.alias("found"))
    of = lambda *names: F.filter("found", lambda s: s["kind"].isin(*names))
    return rows.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
                       F.sha2(_spans(of(*kinds)).cast("binary"), 256).alias("base_sha256"), _spans(F.col("found")).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card, phone and account numbers in every document."""
    return _span_digest(_table(spark, data_dir, "documents"), pii.find_personal_data(F.col("text")), ("email", "ip", "card", "phone"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assigned passwords, access keys, long hexadecimal strings and other secrets in every document."""
    return _span_digest(_table(spark, data_dir, "documents"), secrets.find_secrets(F.col("text")), ("assign", "access", "hex"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    vectors = topk.scaled(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return topk.search(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, with the number of lines before and removed."""
    return line_dedup.drop_repeated_runs(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc.doc_id", "clean.*")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations without snapshots of longer ones, as training texts."""
    return chat.render(_table(spark, data_dir, "conversations"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or quotes, with the places of the best-known names and a score for the fullest notice."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.xxhash64("text").alias("digest"), "text")
    found = licenses.find_licenses(docs, ["doc_id", "digest"])
    named = F.col("notice") < len(licenses.NAMES)
    labels = lambda of: F.array_join(F.array_sort(F.collect_set(of)), ",")
    by_doc = found.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("of")).agg(
        F.count_if(named).alias("n_base"), F.min(F.when(named, F.col("first_word"))).alias("first_word"), F.max(F.when(named, F.col("first_word"))).alias("last_word"),
        labels(F.when(named, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"), F.max("share").alias("score"))
    sizes = docs.select("doc_id", "digest", F.size(licenses.words(F.col("text"))).cast("long").alias("n_words"))
    rows = sizes.join(by_doc, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left")
    return rows.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                       *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")), F.coalesce("score", F.lit(0.0)).alias("score"))
