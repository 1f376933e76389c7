"""Document quality scoring with hierarchical empirical Bayes, combining text evidence with host and path priors.

The proportion of good documents is modelled at three nested levels: corpus, host and path.
A classifier scores every text. Grouped sums of the scores estimate each level's mean and, by the method of moments,
its variance. A host or path with few documents is shrunk towards its parent level. A document's prior is
its path's leave-one-out posterior, which is then updated with the classifier's likelihood ratio.

Texts are read once and never shuffled. Sums are pre-aggregated and then joined back, so a host may be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.document_classifier import train_classifier, with_features
from shoplake.llm.tables import stored

# Bounds on a level's prior strength, as a pseudo-count of documents. The maximum means no between-group variance.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6


def url_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or bare host name, without user info, port or `www.`."""
    return F.regexp_extract(
        F.lower(url), r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1
    )


def url_section(url: Column) -> Column:
    """Extract the first directory of a URL's path, or an empty string if there is none."""
    return F.regexp_extract(url, r"^(?:[^/]*//)?+[^/?#]*+/([^/?#]*)/", 1)


def compute_quality_posteriors(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_score: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Return (doc_id, host, path, text_score, host_quality, path_quality, score, kept) for every row of `docs`.

    `labels` holds (doc_id, quality) with 1 for good and 0 for bad. The classifier is trained on at most
    `max_training_rows` of them, while the priors are aggregated over all documents. `text_score` is the classifier's
    probability, `score` is the posterior probability, and `kept` is true when `score >= min_score`.

    Null text is treated as empty. Rows without a host use the corpus prior, and a null path means the host's root.
    Duplicate texts count once per path. Null labels are ignored, and conflicting labels resolve to the lowest.
    Without any labels, every score is 0.5. Other columns are ignored.
    """
    site = F.struct(
        F.nullif(host, F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
    )
    site_docs = docs.select(
        "doc_id", "text", site.alias("site"), F.xxhash64("text").alias("text_hash")
    )
    features = stored(
        with_features(site_docs).select("doc_id", "site.*", "text_hash", "features"),
        "quality-features",
    )
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    classifier = train_classifier(
        features.join(doc_labels, "doc_id"), max_training_rows
    )

    log_odds = classifier.log_odds(F.col("features"))
    scored = features.withColumns(
        {
            "evidence": log_odds - classifier.base_log_odds,
            "text_score": _logistic(log_odds),
        }
    )
    posteriors = with_site_priors(scored.drop("features"))
    score = F.round(
        _logistic(F.col("evidence") + F.log(F.col("prior") / (1 - F.col("prior")))), 6
    )
    level_scores = [
        F.round(name, 6).alias(name)
        for name in ("text_score", "host_quality", "path_quality")
    ]
    result = posteriors.select(
        "doc_id", "host", "path", *level_scores, score.alias("score")
    )
    return result.withColumn("kept", F.col("score") >= min_score)


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add `host_quality`, `path_quality` and a leave-one-out `prior` to (host, path, text_hash, text_score) rows."""
    # Use decimals so that sums do not depend on row order.
    text_score = F.col("text_score").cast("decimal(10,9)")
    distinct_scores = scored.select(
        "host", "path", "text_hash", text_score.alias("vote")
    ).distinct()
    paths = distinct_scores.groupBy("host", "path").agg(
        F.count("*").alias("path_n"), F.sum("vote").alias("path_good")
    )
    paths = stored(paths, "paths")
    hosts = paths.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
    )
    hosts = stored(hosts, "hosts")
    corpus_n, corpus_good = hosts.agg(F.sum("host_n"), F.sum("host_good")).first()
    corpus_prior = F.lit((float(corpus_good or 0) + 1) / ((corpus_n or 0) + 2))
    sites = stored(paths.join(hosts, "host"), "sites")

    host_n, host_good, path_n, path_good = (
        F.col(name).cast("double")
        for name in ("host_n", "host_good", "path_n", "path_good")
    )
    host_strength = _estimate_prior_strength(
        hosts.dropna(), host_good, host_n, corpus_prior, F.lit(corpus_n)
    )
    path_strength = _estimate_prior_strength(
        sites, path_good, path_n, host_good / host_n, host_n
    )

    other_paths_mean = _beta_posterior_mean(
        host_good - path_good, host_n - path_n, corpus_prior, host_strength
    )
    # The host estimate is itself uncertain, which adds variance to the path's prior.
    strength = 1 / (1 / path_strength + 1 / (host_strength + host_n - path_n))
    prior = _beta_posterior_mean(
        path_good - text_score, path_n - 1, other_paths_mean, strength
    )
    with_host = scored.join(sites, ["host", "path"]).withColumns(
        {
            "host_quality": _beta_posterior_mean(
                host_good, host_n, corpus_prior, host_strength
            ),
            "path_quality": _beta_posterior_mean(
                path_good, path_n, other_paths_mean, strength
            ),
            "prior": F.least(F.greatest(prior, F.lit(1e-9)), F.lit(1 - 1e-9)),
        }
    )
    default_priors = dict.fromkeys(
        ("host_quality", "path_quality", "prior"), corpus_prior
    )
    without_host = scored.filter(F.col("host").isNull()).withColumns(default_priors)
    return with_host.select(*without_host.columns).union(without_host)


def _beta_posterior_mean(
    successes: Column, count: Column, prior: Column, strength: Column | float
) -> Column:
    """Return the mean of a beta posterior."""
    return (successes + strength * prior) / (count + strength)


def _estimate_prior_strength(
    groups: DataFrame,
    successes: Column,
    n: Column,
    parent_rate: Column,
    parent_n: Column,
) -> float:
    """Estimate a level's prior strength as a pseudo-count. Less overdispersion between groups gives a stronger prior.

    Each group's rate is compared with `parent_rate`, which includes the group itself; the variance corrects for this.
    """
    sampling_variance = (1 - n / parent_n) * parent_rate * (1 - parent_rate)
    excess_variance, max_excess_variance = groups.agg(
        F.sum(n * (successes / n - parent_rate) ** 2 - sampling_variance),
        F.sum((n - 1) * sampling_variance),
    ).first()
    if not max_excess_variance or excess_variance <= 0:
        return MAX_STRENGTH
    return round(
        min(max(max_excess_variance / excess_variance - 1, MIN_STRENGTH), MAX_STRENGTH),
        3,
    )


def _logistic(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
