"""DataFrame-based text features: vocabulary, TF-IDF weights and chi-squared scores.

A *documents* DataFrame has one row per ad, with ``id``, ``subset`` and a ``tokens`` array. The
vocabulary is kept as a DataFrame because its size grows with the data.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    isnull,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from saleyard.operators.joins import fits_broadcast, lookup_join
from saleyard.operators.ordering import rank_small_table
from saleyard.session import materialize

MAX_INLINE_STOP_WORDS = 2000

# L2 normalization sorts each task's terms, which takes about 100 bytes per term.
TOKENS_PER_TASK = 2**21


def drop_stop_words(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words from ``tokens``, with an inline filter for short lists or else a join.

    ``stop_words`` must have one row per distinct ``term``.
    """
    stop_terms = [row.term for row in stop_words.take(MAX_INLINE_STOP_WORDS + 1)]
    if len(stop_terms) <= MAX_INLINE_STOP_WORDS:
        return documents.withColumn(
            "tokens", F.filter("tokens", lambda token: ~token.isin(stop_terms))
        )
    passthrough_columns = [name for name in documents.columns if name != "tokens"]
    exploded = documents.select(
        *passthrough_columns, explode_outer("tokens").alias("term")
    )
    flagged = lookup_join(
        exploded, materialize(stop_words.withColumn("stop", lit(True))), ["term"]
    )
    tokens = collect_list(when(isnull("stop"), col("term"))).alias("tokens")
    return flagged.groupBy(*passthrough_columns).agg(tokens).select(*documents.columns)


def fit_vocabulary(documents: DataFrame) -> DataFrame:
    """Compute each term's ``n_occurrences``, document frequency (``n_ads``) and smoothed ``idf``.

    Each ad is exploded into its distinct terms, a null sentinel, and then all its tokens. A single
    pass can then compute document frequencies, the total document count, and term occurrences.
    """
    distinct_terms = array_append(array_distinct("tokens"), lit(None))
    exploded = documents.withColumn("once", distinct_terms).select(
        F.size("once").alias("n_once"),
        posexplode(concat("once", "tokens")).alias("place", "term"),
    )
    is_token = col("place") >= col("n_once")
    counts = materialize(
        exploded.groupBy("term").agg(
            count_if(is_token).alias("n_occurrences"),
            count_if(~is_token).alias("n_ads"),
        )
    )
    n_documents = sum(row.n_ads for row in counts.filter(isnull("term")).collect())
    idf = log((1 + n_documents) / (1 + col("n_ads"))) + 1
    return counts.dropna(subset="term").withColumn("idf", idf)


def select_top_terms(vocabulary: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent terms, with their rank in ``pos``."""
    sort_keys = [desc("n_occurrences"), "term"]
    ranked = rank_small_table(vocabulary.orderBy(*sort_keys).limit(size), sort_keys)
    return ranked.select("term", "pos", "n_occurrences", "n_ads", "idf")


def tfidf(
    documents: DataFrame,
    vocabulary: DataFrame,
    damped: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute ``tf`` and the TF-IDF ``weight`` for each document and in-vocabulary term.

    Both inputs should be materialized. Weights are L2-normalized per document. ``damped`` applies
    sublinear scaling, using 1 + ln(tf) instead of tf. Other document columns are passed through,
    as are the vocabulary columns named in ``carry``.
    """
    passthrough_columns = [name for name in documents.columns if name != "tokens"]
    idf_lookup = vocabulary.select("term", "idf", *carry)
    can_broadcast = fits_broadcast(idf_lookup)
    n_tokens = documents.agg(F.sum(array_size("tokens"))).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism,
        documents.rdd.getNumPartitions(),
        math.ceil(n_tokens / TOKENS_PER_TASK),
    )
    # A broadcast join preserves partitioning, so normalization only needs one shuffle by id up
    # front. Otherwise the term counts are shuffled for the join and then repartitioned by id.
    term_counts = _count_terms(
        documents.repartition(n_partitions, "id") if can_broadcast else documents,
        passthrough_columns,
    )
    joined = lookup_join(
        term_counts, idf_lookup, ["term"], "inner", can_broadcast, frequency=-col("idf")
    )
    joined = joined if can_broadcast else joined.repartition(n_partitions, "id")
    raw_weight = (1 + log("tf") if damped else col("tf")) * col("idf")
    l2_norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy("id")))
    return joined.select(
        *passthrough_columns,
        "term",
        *carry,
        "tf",
        (raw_weight / l2_norm).alias("weight")
    )


def price_class(price: str, bounds: Sequence[int]) -> Column:
    """Return the zero-based price bucket: the number of bounds at or below the price."""
    return sum(((col(price) >= bound).cast("int") for bound in bounds), lit(0))


def chi2_scores(documents: DataFrame, weights: DataFrame, label: str) -> DataFrame:
    """Compute each term's ``total_weight`` and its chi-squared score against the class label.

    ``label`` names a low-cardinality class column in both DataFrames. Documents without terms
    still count toward the size of their class.
    """
    class_sizes = dict(documents.groupBy(label).count().collect())
    total_weight = F.sum("weight")

    def compute_class_chi2(class_label: object, size: int) -> Column:
        observed = F.sum(when(col(label) == class_label, col("weight")).otherwise(0.0))
        expected = total_weight * size / sum(class_sizes.values())
        return (observed - expected) ** 2 / expected

    chi2 = sum(
        (compute_class_chi2(*item) for item in sorted(class_sizes.items())), lit(0.0)
    )
    return weights.groupBy("term").agg(
        total_weight.alias("total_weight"), chi2.alias("chi2")
    )


def approx_frequent_terms(
    documents: DataFrame, min_share: float, error: float
) -> DataFrame:
    """Find terms that make up at least ``min_share`` of all tokens, using a frequent-items sketch.

    The count error is at most ``error`` times the total token count, so terms within that margin
    below the threshold may be included. Only fixed-size sketches are shuffled, regardless of the
    vocabulary size.
    """
    if not 0 < error < min_share:
        raise ValueError("error must be positive and below min_share")
    # The sketch's error bound is 3.5 / n_tracked of the total token count.
    n_top = math.ceil(1 / (min_share - error))
    n_tracked = math.ceil(8 / error)
    top_k = call_function("approx_top_k", col("term"), lit(n_top), lit(n_tracked))
    sketch = documents.select(explode("tokens").alias("term")).agg(
        top_k.alias("top"), count("*").alias("n_tokens")
    )
    terms = sketch.select(inline("top").alias("term", "n_occurrences"), "n_tokens")
    return terms.filter(
        col("n_occurrences") >= col("n_tokens") * (min_share - error / 2)
    )


def _count_terms(documents: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Compute ``tf`` per document and term by run-length encoding each sorted token array."""
    tokens = col("tokens")
    boundaries = col("cuts")
    indices = sequence(lit(0), F.size(tokens))
    change_indices = F.filter(
        indices, lambda i: ~get(tokens, i - 1).eqNullSafe(get(tokens, i))
    )
    runs = transform(
        F.slice(boundaries, 2, F.size(boundaries)),
        lambda end, k: struct(
            tokens[boundaries[k]], (end - boundaries[k]).cast("bigint")
        ),
    )
    with_boundaries = documents.withColumn("tokens", sort_array(tokens)).withColumn(
        "cuts", change_indices
    )
    return with_boundaries.select(
        *passthrough_columns, inline(runs).alias("term", "tf")
    )
