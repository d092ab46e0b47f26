"""Text analysis jobs for ad descriptions, keywords and skills."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct

from saleyard.functions.pricing import to_dollars
from saleyard.functions.strings import tokens
from saleyard.models.text_model import RidgeConfig, fit_text_model, read_text_model
from saleyard.operators import cleaning, profile, text
from saleyard.operators.ordering import rank_small_table
from saleyard.operators.splits import hash_split, held_out_rows, training_rows
from saleyard.plans import inputs
from saleyard.session import materialize, small_batches
from saleyard.sources import outputs
from saleyard.sources.term_lists import read_stop_words, read_words

WEIGHT_COLUMNS = ("id", "term", "subset", "tf", "weight")


def description_tfidf(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit TF-IDF on the training ads, apply it to all descriptions, and save the results.

    Returns one row per ad and in-vocabulary term, with weights L2-normalized per ad. Test ads are
    transformed like unseen data and affect neither the vocabulary nor the IDF.
    """
    output_root = outputs.output_dir(spark, out_dir)
    documents = materialize(_load_documents(spark, data_dir))
    fitted_vocabulary = text.fit_vocabulary(training_rows(documents))
    vocabulary = outputs.overwrite_table(
        fitted_vocabulary, f"{output_root}/description_vocabulary"
    )
    weights = text.tfidf(documents, vocabulary).select(*WEIGHT_COLUMNS)
    saved_weights = outputs.overwrite_table(
        weights, f"{output_root}/description_weights"
    )
    ad_counts = documents.groupBy("subset").agg(count("*").alias("n_ads"))
    term_counts = saved_weights.groupBy("subset").agg(
        count_distinct("term").alias("n_terms")
    )
    outputs.report_metrics(
        ad_counts.join(term_counts, "subset", "left").fillna(0),
        f"{output_root}/description_report",
    )
    return saved_weights


def top_terms(spark: SparkSession, data_dir: str, *, size: int = 20) -> DataFrame:
    """Find the most frequent terms in the training ads, which form the capped feature vocabulary.

    Returns one row per term, ranked by occurrence count, with its document frequency and IDF. Stop
    words are excluded.
    """
    documents = training_rows(_load_documents(spark, data_dir))
    return text.select_top_terms(text.fit_vocabulary(documents), size)


def top_term_tfidf(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, size: int = 20
) -> DataFrame:
    """Compute sublinear TF-IDF features for the top terms and write them partitioned by subset.

    Returns one row per ad and top term it contains. Term frequency is scaled as 1 + ln(tf) to limit
    the effect of repetition.
    """
    weights = _top_term_weights(materialize(_load_documents(spark, data_dir)), size)
    path = f"{outputs.output_dir(spark, out_dir)}/top_term_features"
    return outputs.overwrite_table(weights.select(*WEIGHT_COLUMNS), path, ["subset"])


def select_terms_chi2(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    class_bounds: Sequence[int] = (2500, 5000, 10_000, 25_000),
    size: int = 20,
    n_selected: int = 10,
) -> DataFrame:
    """Select the top terms that best separate the price classes and write their features.

    Returns one row per top term. The chi-squared score compares the term's observed weight per
    class in the training set with the weight expected from the class sizes.
    """
    price_class = text.price_class("price", class_bounds).alias("price_class")
    documents = materialize(_load_documents(spark, data_dir, price_class))
    weights = materialize(_top_term_weights(documents, size))
    scores = text.chi2_scores(
        training_rows(documents), training_rows(weights), "price_class"
    )
    ranked = rank_small_table(scores, [F.round("chi2", 6).desc(), "term"])
    ranked = materialize(ranked.withColumn("selected", col("pos") <= n_selected))
    selected_weights = weights.join(
        broadcast(ranked.filter("selected")), "term", "left_semi"
    )
    path = f"{outputs.output_dir(spark, out_dir)}/selected_term_features"
    outputs.overwrite_table(selected_weights.select(*WEIGHT_COLUMNS), path, ["subset"])
    return ranked


def text_price_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: RidgeConfig = RidgeConfig(),
) -> DataFrame:
    """Train a price model on descriptions only, save it, and score the test ads.

    Returns one row per test ad. The model is a ridge regression on the TF-IDF weights, and its
    accuracy shows how well the description alone predicts the price.
    """
    workspace = inputs.resolve_workspace(
        spark, data_dir, out_dir, inputs.AD_AND_WORD_TABLES
    )
    source_fingerprint = inputs.source_fingerprint(
        spark, data_dir, workspace, inputs.AD_AND_WORD_TABLES
    )
    documents = materialize(_load_documents(spark, data_dir, "price", "logprice"))
    model = fit_text_model(training_rows(documents), "logprice", settings)
    model_path = outputs.replace(
        spark, f"{workspace}/text_model", model.write, source_fingerprint
    )
    scored = read_text_model(spark, model_path).score(held_out_rows(documents))
    estimate = to_dollars("prediction").alias("estimate")
    return scored.dropna(subset="prediction").select("id", "n_terms", "price", estimate)


def apply_text_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Vectorize and score the descriptions of newly extracted ads with the saved text model.

    Writes the TF-IDF weights and price estimates, and returns one row per plausible ad in the
    downloaded pages. The vocabulary and model are not updated. A rising share of out-of-vocabulary
    tokens indicates that the model needs retraining.
    """
    if not model_dir:
        tables = inputs.AD_AND_WORD_TABLES
        workspace = inputs.resolve_workspace(spark, data_dir, out_dir, tables)
        model_dir = inputs.ensure_artifact(
            text_price_model, spark, data_dir, workspace, "text_model", tables
        )
    model = read_text_model(spark, outputs.require_latest_version(spark, model_dir))
    output_root = outputs.output_dir(spark, out_dir)
    ads = inputs.load_page_ads(spark, data_dir).withColumnRenamed("row_no", "fetch_id")
    with small_batches(spark):
        documents = materialize(_tokenize_ads(ads, data_dir, "fetch_id", "price"))
    weights = outputs.overwrite_table(
        model.weigh(documents), f"{output_root}/page_description_weights"
    )
    scored = model.score(documents, weights).dropna(subset="prediction")
    n_tokens = F.size("tokens").cast("bigint")
    estimates = scored.select(
        "id",
        "fetch_id",
        n_tokens.alias("n_tokens"),
        (n_tokens - col("n_known")).alias("n_unknown"),
        "n_terms",
        "weight_sum",
        "price",
        to_dollars("prediction").alias("estimate"),
    )
    return outputs.overwrite_table(estimates, f"{output_root}/page_text_estimates")


def approx_top_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find frequent description terms with a sketch, as candidates for the keyword list.

    Returns one row per term that makes up roughly ``min_share`` or more of all tokens. There are no
    false negatives, and the count error is at most ``error`` times the total token count.
    """
    return text.approx_frequent_terms(
        _load_documents(spark, data_dir), min_share, error
    )


def keyword_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices of ads with and without each keyword.

    Returns one row per keyword, including those with no matches in the model ads. Uses the same
    substring matching as the keyword flags, so the result shows each flag's price difference.
    """
    word_lists = read_words(spark, data_dir)
    ads = cleaning.with_term_matches(inputs.model_ads(spark, data_dir), word_lists)
    price_stats = profile.summarize_prices_by_term(
        ads, {"mention": col("keyword_hits")}, word_lists.keyword
    )
    return price_stats.select(col("term").alias("keyword"), "mention.*")


def skill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ad count and median price per skill, for both substring and exact matches.

    Returns one row per skill in the reference list. A skill's flag is also set by any longer skill
    that contains its name; comparing the two results shows the impact of these false positives.
    """
    word_lists = read_words(spark, data_dir)
    ads = cleaning.with_term_matches(inputs.model_ads(spark, data_dir), word_lists)
    matches = {
        "flagged": col("skill_hits"),
        "exact": cleaning.exact_skill_matches(col("skill_hits")),
    }
    return profile.summarize_prices_by_term(ads, matches, word_lists.skill).select(
        col("term").alias("skill"),
        *(
            col(f"{match_type}.n_with").alias(f"n_{match_type}")
            for match_type in matches
        ),
        *(
            col(f"{match_type}.median_price_with").alias(f"median_price_{match_type}")
            for match_type in matches
        ),
    )


def _load_documents(
    spark: SparkSession, data_dir: str, *extra: Column | str
) -> DataFrame:
    ads = hash_split(inputs.model_ads(spark, data_dir), "id")
    return _tokenize_ads(ads, data_dir, "subset", *extra)


def _tokenize_ads(ads: DataFrame, data_dir: str, *extra: Column | str) -> DataFrame:
    documents = ads.select("id", tokens(col("description")).alias("tokens"), *extra)
    return text.drop_stop_words(documents, read_stop_words(ads.sparkSession, data_dir))


def _top_term_weights(documents: DataFrame, size: int) -> DataFrame:
    vocabulary = materialize(
        text.select_top_terms(text.fit_vocabulary(training_rows(documents)), size)
    )
    # Out-of-vocabulary tokens do not affect the weights, so filter them out before the shuffle.
    terms = [row.term for row in vocabulary.collect()]
    filtered = documents.withColumn(
        "tokens", F.filter("tokens", lambda token: token.isin(terms))
    )
    return text.tfidf(filtered, vocabulary, damped=True)
