"""Retrieval over reviews: templated chunks, a TF-IDF index as postings, and top-k search.

The index is a postings table (chunk_id, term, weight) built with explode and
group-by. Search deals the chunks into blocks, scores every query against each
block in one task, and merges the k best of the blocks with a ranked window.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_text


def _text(c: F.Column) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def review_chunks(unified: DataFrame) -> DataFrame:
    """One retrieval chunk of templated text per review."""
    text = F.concat(F.lit("Reseña "), _text(F.col("platform")), F.lit(" ("),
                    _text(F.date_format("review_date", "yyyy-MM-dd")), F.lit(", "), _text(F.col("rating")),
                    F.lit("/5): "), _text(F.col("review_text")))
    return unified.select(F.col("review_id").alias("chunk_id"), "venue_id", text.alias("text"))


def tokens(text: F.Column) -> F.Column:
    """Runs of at least two letters or digits of the normalised text."""
    return F.regexp_extract_all(normalize_text(text), F.lit(r"([\p{L}\p{N}]{2,})"), 1)


def terms_of_tokens(toks: F.Column) -> F.Column:
    """Unigrams and adjacent bigrams of a token array column.

    ``toks`` must be a column reference, not an expression: Spark evaluates
    lambda captures per element, so an expression would be recomputed for
    every token.
    """
    bigrams = F.transform(F.sequence(F.lit(1), F.greatest(F.size(toks) - 1, F.lit(1))),
                          lambda i: F.concat_ws(" ", F.element_at(toks, i), F.element_at(toks, i + 1)))
    bigrams = F.when(F.size(toks) >= 2, bigrams).otherwise(F.array().cast("array<string>"))
    return F.concat(toks, bigrams)


def _exploded_terms(df: DataFrame, key: str, text: str) -> DataFrame:
    t = df.select(key, tokens(F.col(text)).alias("_toks"))
    return t.select(key, F.explode(terms_of_tokens(F.col("_toks"))).alias("term"))


def tfidf_index(chunks: DataFrame):
    """Postings (chunk_id, term, weight) with smoothed idf and L2-normalised chunk vectors, and the idf table."""
    tf = _exploded_terms(chunks, "chunk_id", "text").groupBy("chunk_id", "term").agg(F.count("*").alias("tf"))
    n_docs = chunks.select("chunk_id").distinct().count()
    idf = tf.groupBy("term").agg(F.count("*").alias("df")).select(
        "term", (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
    w = tf.join(idf, "term").select("chunk_id", "term", (F.col("tf") * F.col("idf")).alias("_w"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("chunk_id")))
    postings = w.select("chunk_id", "term", (F.col("_w") / norm).alias("weight"))
    return postings, idf


def tfidf_search(queries: DataFrame, postings: DataFrame, idf: DataFrame, k: int = 4,
                 min_score: float = 0.05, blocks: int = 128) -> DataFrame:
    """Top ``k`` chunks per query by cosine similarity, scores below ``min_score`` dropped.

    A word that most texts contain links every query to every chunk. These pairs are scored within
    ``blocks`` groups of chunks and only the best of each leave it. Queries with the same terms are scored once.
    """
    q = _exploded_terms(queries, "prompt_id", "prompt_text").groupBy("prompt_id", "term").agg(F.count("*").alias("tf"))
    q = q.join(idf, "term").groupBy("prompt_id").agg(F.array_sort(F.collect_list(F.struct("term", (F.col("tf") * F.col("idf")).alias("w")))).alias("vector"))
    q = q.withColumn("query", F.min("prompt_id").over(Window.partitionBy("vector")))
    asked = q.filter(F.col("prompt_id") == F.col("query"))
    used = asked.select(F.explode("vector.term").alias("term")).distinct()
    known = postings.join(used, "term", "left_semi").withColumn("block", F.pmod(F.xxhash64("chunk_id"), F.lit(blocks)))
    asked = asked.select("query", F.col("vector.term").alias("terms"), F.col("vector.w").alias("weights"), F.explode(F.sequence(*(F.lit(i).cast("long") for i in (0, blocks - 1)))).alias("block"))
    types = dict(q.dtypes) | dict(postings.dtypes)
    asked, known = (side.repartition(blocks, "block") for side in (asked, known))  # the work lies in the pairs, not in the rows read
    best = asked.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        _best_of_block(k, min_score), f"query {types['query']}, chunk_id {types['chunk_id']}, score double")
    w = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("chunk_id"))
    best = best.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return q.select("prompt_id", "query").join(best, "query").select("prompt_id", "rank", "chunk_id", "score")


def _best_of_block(k: int, min_score: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Function that finds each query's best chunks within one block; ties go to the smaller chunk_id."""
    def best(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        number, chunks = pd.factorize(known["chunk_id"], sort=True)
        weight = known["weight"].to_numpy()
        places = known.groupby("term").indices
        queries, found, scores = [], [], []
        for query, terms, weights in zip(asked["query"], asked["terms"], asked["weights"]):
            score = np.zeros(len(chunks))
            for term, own in zip(terms, weights / np.sqrt(np.sum(weights * weights))):
                at = places.get(term)
                if at is not None:
                    score[number[at]] += own * weight[at]
            top = np.flatnonzero(score >= min_score)
            if len(top) > k:
                top = top[score[top] >= np.partition(score[top], -k)[-k]]
                top = top[np.argsort(-score[top], kind="stable")][:k]
            queries += [query] * len(top)
            found.append(top)
            scores.append(score[top])
        at = np.concatenate([np.empty(0, int), *found])
        return pd.DataFrame({"query": pd.Series(queries, dtype=object), "chunk_id": pd.Series(np.asarray(chunks, dtype=object)[at], dtype=object),
                             "score": np.concatenate([np.empty(0), *scores])})

    return best


def document_chunks(lines: DataFrame) -> DataFrame:
    """Sections of markdown documents as titled texts, from one row per line (document_name, venue_id, row_no, line).

    The first line is the title if it starts with '#', otherwise the document's name
    is. Second-level headings open a section; lines above the first one form one
    without a heading. A document without any filled section stays whole.
    """
    order = Window.partitionBy("document_name").orderBy("row_no")
    number, opens = F.row_number().over(order), F.sum(F.col("line").startswith("## ").cast("int")).over(order)
    first_opens = F.first(F.col("line").startswith("## ").cast("int")).over(order)
    rows = lines.select("*", F.when(number == 1, -1).otherwise(opens - first_opens).alias("section"))
    stripped = lambda line: F.trim(F.regexp_replace(line, "^#+", ""))
    sections = rows.groupBy("document_name", "section").agg(F.min("venue_id").alias("venue_id"), F.array_sort(F.collect_list(F.struct("row_no", "line"))).alias("own"))
    headed = F.col("section") > 0
    body = F.array_join(F.slice("own.line", F.when(headed, 2).otherwise(1), F.size("own")), "\n")
    sections = sections.select("document_name", "venue_id", "section", F.when(headed, stripped(F.get("own.line", F.lit(0)))).alias("heading"),
                               F.regexp_replace(body, r"^\s+|\s+$", "").alias("body"), F.array_join("own.line", "\n").alias("whole"))
    documents = sections.groupBy("document_name").agg(F.min("venue_id").alias("venue_id"), F.max(F.when(F.col("section") < 0, F.col("whole"))).alias("first"),
                                                      F.array_sort(F.collect_list(F.struct("section", "heading", "body", "whole"))).alias("parts"))
    name = F.regexp_replace(F.regexp_replace("document_name", "^.*/", ""), r"\.md$", "")
    documents = documents.withColumn("title", F.when(F.col("first").startswith("#"), stripped(F.col("first"))).otherwise(name))
    documents = documents.withColumn("kept", F.filter("parts", lambda p: (p["section"] >= 0) & (p["body"] != "")))
    text = lambda p: F.concat(F.lit("# "), F.col("title"), F.lit("\n"), F.coalesce(F.concat(F.lit("## "), p["heading"], F.lit("\n")), F.lit("")), p["body"])
    chunks = F.transform("kept", lambda p, i: F.struct((i + 1).cast("int").alias("chunk_no"), p["heading"].alias("heading"), text(p).alias("text")))
    whole = F.array(F.struct(F.lit(1).alias("chunk_no"), F.lit(None).cast("string").alias("heading"), F.array_join("parts.whole", "\n").alias("text")))
    return documents.select("document_name", "venue_id", F.explode(F.when(F.size("kept") > 0, chunks).otherwise(whole)).alias("chunk")).select(
        "document_name", "chunk.chunk_no", "venue_id", "chunk.heading", "chunk.text")
