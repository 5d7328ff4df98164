"""TF-IDF on long-format tables (one row per document and term), so no vocabulary is held in memory."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.keywords import index_terms
from coursegauge.functions.numbers import round_for_ranking
from coursegauge.functions.text import token_counts
from coursegauge.operators.balance import join_skewed
from coursegauge.operators.keyed import top_per_key
from coursegauge.sources.storage import stage


def idf(num_documents: int) -> Column:
    """Return the inverse document frequency ``ln((N + 1) / (df + 1))``, computed from the ``df`` column."""
    return F.log((num_documents + 1) / (F.col("df") + 1))


def compute_max_tfidf_per_group(
    documents: DataFrame, group_col: str, tokens_col: str = "tokens"
) -> DataFrame:
    """Return each term's maximum TF-IDF across a group's documents as ``(group_col, term, score)``.

    Documents with a null group count towards the document frequencies but produce no output rows.
    """
    term_counts = documents.select(group_col, F.inline(token_counts(tokens_col)))
    group_stats = stage(
        term_counts.groupBy(group_col, "term").agg(
            F.max("tf").alias("tf"), F.count("*").alias("documents")
        )
    )
    doc_frequencies = group_stats.groupBy("term").agg(F.sum("documents").alias("df"))
    joined = join_skewed(
        group_stats.dropna(subset=[group_col]), doc_frequencies, "term"
    )
    return joined.select(
        group_col, "term", (F.col("tf") * idf(documents.count())).alias("score")
    )


def compute_hashed_tfidf(
    documents: DataFrame, key: str, num_buckets: int, tokens_col: str = "tokens"
) -> DataFrame:
    """Return ``(key, bucket, tf, tfidf)`` for the hash buckets produced by MLlib's ``HashingTF``."""
    hashed = HashingTF(
        inputCol=tokens_col, outputCol="vector", numFeatures=num_buckets
    ).transform(documents)
    sparse_vectors = hashed.select(key, F.unwrap_udt("vector").alias("vector"))
    nonzero_buckets = sparse_vectors.select(
        key,
        F.inline(F.arrays_zip("vector.indices", "vector.values")).alias("bucket", "tf"),
    )
    bucket_counts = stage(nonzero_buckets.withColumn("tf", F.col("tf").cast("bigint")))
    joined = join_skewed(
        bucket_counts,
        stage(bucket_counts.groupBy("bucket").agg(F.count("*").alias("df"))),
        "bucket",
    )
    return joined.select(
        key, "bucket", "tf", (F.col("tf") * idf(documents.count())).alias("tfidf")
    )


def compute_vocabulary_tfidf(
    documents: DataFrame, key: str, fields: Sequence[str], vocab_size: int
) -> DataFrame:
    """Return ``(key, field, term, vocabulary_rank, tf, score)`` using a separate vocabulary per token column.

    Each vocabulary holds the field's ``vocab_size`` most frequent terms by total count, with ties broken by term.
    """
    unpivoted = documents.unpivot(key, list(fields), "field", "tokens")
    term_counts = unpivoted.select(key, "field", F.inline(token_counts("tokens")))
    term_totals = term_counts.groupBy("field", "term").agg(
        F.sum("tf").alias("total"), F.count("*").alias("df")
    )
    vocabulary = stage(
        top_per_key(term_totals, ["field"], [F.desc("total"), "term"], vocab_size)
    )
    score = F.col("tf") * idf(documents.count())
    return join_skewed(term_counts, vocabulary, ["field", "term"]).select(
        key,
        "field",
        "term",
        F.col("rank").alias("vocabulary_rank"),
        "tf",
        score.alias("score"),
    )


def collect_top_terms(
    scores: DataFrame, key: str, fields: Sequence[str], threshold: float
) -> DataFrame:
    """Collect the terms scoring at least ``threshold`` per key and field, in descending score order.

    ``scores`` is the output of :func:`compute_vocabulary_tfidf`, so each array is bounded by the vocabulary size.
    """
    sort_key = F.struct(-round_for_ranking("score"), "vocabulary_rank", "term")
    term_arrays = [
        F.sort_array(F.collect_list(F.when(F.col("field") == name, sort_key)))[
            "term"
        ].alias(name)
        for name in fields
    ]
    return scores.filter(F.col("score") >= threshold).groupBy(key).agg(*term_arrays)


def compute_keyword_tfidf(keyword_lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute smoothed TF-IDF for the index terms in each document's distinct keywords.

    ``keyword_lists`` has one or more rows per document, each with its ``keys``, a ``seq`` ordering column
    and an array of distinct ``keywords``. The result has one row per document and ``term``:

    - index terms have a positive ``tf``, a ``df`` and a ``score``;
    - keywords have the ``seq`` and ``pos`` of their first occurrence, and score 0 unless they are
      also an index term of the document;
    - a sentinel row with a null term represents the document itself, even if it has no keywords.
    """
    exploded = keyword_lists.select(
        *keys,
        "seq",
        F.expr("posexplode(concat(keywords, array(NULL))) AS (pos, keyword)")
    )
    deduplicated = exploded.groupBy(*keys, "keyword").agg(
        F.min("seq").alias("seq"), F.min_by("pos", "seq").alias("pos")
    )
    keyword_and_terms = F.concat(
        F.array("keyword"), index_terms(F.coalesce("keyword", F.lit("")))
    )
    terms = deduplicated.select(
        *keys, "seq", "pos", F.posexplode(keyword_and_terms).alias("part", "term")
    )
    term_counts = stage(
        terms.groupBy(*keys, "term").agg(
            F.expr("count_if(part > 0) AS tf"),
            F.expr("min(seq) FILTER (WHERE part = 0) AS seq"),
            F.expr("min(pos) FILTER (WHERE part = 0) AS pos"),
        )
    )
    num_documents = term_counts.filter(F.col("term").isNull()).count()
    doc_frequencies = (
        term_counts.filter(F.col("tf") > 0)
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )
    score = F.coalesce(F.col("tf") * (idf(num_documents) + 1), F.lit(0.0))
    return join_skewed(term_counts, doc_frequencies, "term", "left").withColumn(
        "score", score
    )


def build_unit_vectors(scores: DataFrame, key: str) -> DataFrame:
    """L2-normalize the index term scores from :func:`compute_keyword_tfidf`, returning ``(key, term, tf, df, score)``."""
    terms = stage(
        scores.filter(F.col("tf") > 0).select(key, "term", "tf", "df", "score")
    )
    norms = terms.groupBy(key).agg(F.expr("sqrt(sum(score * score)) AS length"))
    return join_skewed(terms, norms, key).selectExpr(
        key, "term", "tf", "df", "score / length AS score"
    )
