"""Tests for shrinkage on sites of known quality and accuracy on held-out labels. Low-quality texts are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm.site_quality import (
    compute_quality_posteriors,
    url_host,
    url_section,
    with_site_priors,
)
from shoplake.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
SCORED_SCHEMA = "host string, path string, text_hash bigint, text_score double"


def compute_priors(
    spark, scores_by_site: dict[tuple, list[float]], copies: list[tuple] = ()
) -> dict[tuple, tuple]:
    rows = [
        (*site, i, score)
        for site, scores in scores_by_site.items()
        for i, score in enumerate(scores)
    ]
    prior_rows = (
        with_site_priors(table(spark, SCORED_SCHEMA, [*rows, *copies]))
        .filter("text_hash = 0")
        .collect()
    )
    return {(row.host, row.path): row for row in prior_rows}


def test_extracts_host_and_section_from_urls_and_bare_names(spark):
    urls = [
        "https://me@WWW.Example.org:8/Blog/a?x=/y/",
        "example.org/page",
        "http://a.example?q=/b/",
        "src7",
        "",
        None,
    ]
    df = make_documents(spark, urls).withColumns(
        {"host": url_host(F.col("text")), "path": url_section(F.col("text"))}
    )
    expected = [
        ("example.org", "Blog"),
        ("example.org", ""),
        ("a.example", ""),
        ("src7", ""),
        ("", ""),
        (None, None),
    ]
    assert collect_by_id(df, "host", "path") == expected


def test_shrinkage_estimates_have_lower_mse_than_site_and_global_means(spark):
    rng = Random(0)
    true_quality = {
        (f"host{number}", ""): rng.betavariate(6, 2) for number in range(300)
    }
    scores_by_site = {
        site: [
            float(rng.random() < true_quality[site])
            for _ in range(rng.choice([1, 3, 30]))
        ]
        for site in true_quality
    }
    priors = compute_priors(spark, scores_by_site)
    global_mean = np.mean(sum(scores_by_site.values(), []))

    def compute_mse(estimator) -> float:
        return np.mean(
            [(estimator(site) - quality) ** 2 for site, quality in true_quality.items()]
        )

    baseline_errors = compute_mse(
        lambda site: np.mean(scores_by_site[site])
    ), compute_mse(lambda site: global_mean)
    assert compute_mse(lambda site: priors[site].host_quality) < 0.75 * min(
        baseline_errors
    )


def test_prior_is_leave_one_out_and_falls_back_to_nearest_level_with_data(spark):
    scores_by_site = {
        (host, path): [score] * 40
        for host, score in (("good", 0.95), ("bad", 0.05))
        for path in "abc"
    }
    scores_by_site |= {
        ("good", "ads"): [0.05] * 40,
        ("good", "new"): [0.0],
        ("bad", "new"): [1.0],
    }
    scores_by_site |= {("unheard", ""): [1.0], (None, ""): [1.0] * 5}
    priors = compute_priors(
        spark, scores_by_site, copies=[("good", "a", 99, 0.0)] * 1000
    )
    global_prior = priors[None, ""].prior
    assert global_prior == pytest.approx(0.45, abs=0.02) and priors[
        "unheard", ""
    ].prior == pytest.approx(global_prior)
    assert priors["good", "a"].prior > 0.85 > priors["good", "new"].prior > 0.65
    assert max(priors["good", "ads"].prior, priors["bad", "new"].prior) < 0.15


def test_site_prior_determines_outcome_only_for_borderline_texts(spark):
    def make_noisy_text(seed: int, noise_ratio: float = 1) -> str:
        return generate_prose(seed).replace(" ", "### ", int(200 * noise_ratio))

    pages = [(generate_prose(seed), "good.example/a/") for seed in range(60)]
    pages += [(make_noisy_text(seed), "bad.example/a/") for seed in range(60)]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(120)] + [
        (doc_id, doc_id % 2) for doc_id in range(120, 160)
    ]
    pages += [
        (make_noisy_text(seed, 0.2), f"mixed{seed}.example") for seed in range(40)
    ]
    pages += [
        (make_noisy_text(99, 0.2), "good.example/a/"),
        (make_noisy_text(99, 0.2), "bad.example/a/"),
        (make_noisy_text(98, 1), "unheard.example"),
    ]
    docs = table(
        spark,
        "doc_id bigint, text string, url string",
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
    )
    scored_df = compute_quality_posteriors(
        docs,
        table(spark, LABEL_SCHEMA, labels),
        url_host(F.col("url")),
        url_section(F.col("url")),
    )
    assert collect_by_id(scored_df, "kept")[-3:] == [True, False, False]


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (1, 0), (1, 1), (3, 1)]], ids=["none", "odd"]
)
def test_scores_all_edge_case_rows(spark, labels):
    docs = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, generate_prose(0, 400_000)], {0: None}
        ),
        "features",
        "score",
        "site",
    )
    host = F.when(F.col("doc_id") > 2, F.col("source"))
    scores = collect_by_id(
        compute_quality_posteriors(
            docs.union(docs), table(spark, LABEL_SCHEMA, labels), host, F.col("lang")
        ),
        "score",
    )
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) + 2 and scores[::2] == scores[1::2]
    assert all(0 <= score <= 1 for score in scores) if labels else set(scores) == {0.5}


def test_predicts_held_out_labels(spark, sample_corpus):
    docs, labels = (
        read_corpus_table(spark, sample_corpus, name)
        for name in ("documents", "labels")
    )
    scored_df = compute_quality_posteriors(
        docs, labels.filter("doc_id % 3 > 0"), F.col("source"), F.col("lang")
    )
    held_out = collect_by_id(
        scored_df.join(labels.filter("doc_id % 3 = 0"), "doc_id"), "kept", "quality"
    )
    assert np.mean([kept == quality for kept, quality in held_out]) >= 0.97
