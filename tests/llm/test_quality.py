"""Test statistics against plain Python, rules on synthetic low-quality text, and the classifier on held-out labels."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from holdfast.llm import discriminant
from holdfast.llm.discriminant import QualityClassifier
from holdfast.llm.gaussian import with_ones
from holdfast.llm.quality_rules import QualityRules, keep_quality_documents
from holdfast.llm.queries import quality_scores, quality_verdicts
from holdfast.llm.robust import robust_estimates
from holdfast.llm.statistics import STATISTICS, with_statistics
from holdfast.sources.inputs import read_table, create_small_df
from tests.llm.corpus import documents, random_prose, split_words
from tests.support import assert_rows_equal, pairwise_auc, get_physical_plan, read_arrow

GROUPED_SCHEMA = "doc_id long, text string, lang string, source string"


def compute_reference_statistics(text: str | None) -> dict[str, int]:
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    char_classes = {
        "n_symbols": "#*$%&|<>",
        "n_capitals": "A-Z",
        "n_digits": "0-9",
        "n_stops": ".,;:",
        "n_exclamations": "!?",
    }
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "n_short_words": sum(len(word) <= 3 for word in words),
        "n_doubled_words": sum(a == b for a, b in zip(words, words[1:])),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "word_chars": sum(map(len, words)),
        **{
            name: len(re.findall(f"[{chars}]", text))
            for name, chars in char_classes.items()
        },
    }


def test_statistics_match_plain_python(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\xa0",
        "#",
        "É",
        "\U0001f600",
        "Q7!",
        ".",
        "\0",
    ]
    texts = [
        None,
        "",
        "\n\n",
        "a b c d e",
        "a b c d e",
        "x " * 6,
        random_prose(rng, 150_000),
    ]
    texts += [
        "".join(rng.choices(fragments[: rng.randint(2, 16)], k=rng.randint(0, 60)))
        for _ in range(500)
    ]
    actual = with_statistics(
        documents(spark, list(enumerate(texts))).withColumn("n_words", lit("mine"))
    )
    expected = [
        (id, *map(compute_reference_statistics(text).get, STATISTICS))
        for id, text in enumerate(texts)
    ]
    assert_rows_equal(actual.select("doc_id", *STATISTICS), expected)


def test_robust_estimates_resist_clustered_outliers_regardless_of_chunk_size(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 380, 0], [380, 400, 0], [0, 0, 100]])
    # The outliers lie within the range of each coordinate, and only break their correlation.
    points = np.vstack(
        [
            rng.multivariate_normal([50, 0, 0], covariance, 3000),
            rng.normal([80, -30, 0], 2, (900, 3)),
        ]
    )
    rows = [
        (group, point.tolist())
        for group, group_points in enumerate([points, np.ones((50, 3)), points[:1]])
        for point in group_points
    ]
    vectors = create_small_df(spark, rows, "group long, x array<double>")
    unchunked, chunked = (
        sorted(robust_estimates(vectors, 3, chunk_rows=size).collect())
        for size in (10_000, 200)
    )
    assert [row.n_rows for row in unchunked] == [3900, 50, 1]
    np.testing.assert_allclose(
        [row.whitening for row in unchunked],
        [row.whitening for row in chunked],
        atol=1e-8,
    )

    whitening = np.array(unchunked[0].whitening)
    distances = np.square(with_ones(points) @ whitening.T).sum(axis=1)
    np.testing.assert_allclose(
        whitening[:, 1:] @ covariance @ whitening[:, 1:].T, np.eye(3), atol=0.2
    )
    assert distances[:3000].max() < 25 and distances[3000:].min() > 40
    centred = points - points.mean(axis=0)
    assert (
        np.median(
            (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(axis=1)[3000:]
        )
        < 5
    )


def test_outliers_are_detected_per_group(spark, no_broadcasts):
    rng = random.Random(2)

    def generate_texts(n, separator):
        return [
            random_prose(rng, rng.randint(60, 400)).replace(" ", separator)
            for _ in range(n)
        ]

    inliers = [
        (text, "en", None)
        for text in [*generate_texts(40, " "), random_prose(rng, 60_000)]
    ]
    inliers += [(text, None, "en") for text in generate_texts(40, "## ")] + [
        (generate_texts(1, "!! ")[0], "xx", "alone")
    ]
    outliers = [
        (text, "en", None)
        for text in generate_texts(8, "## ") + [None, "", "too short", "spam " * 50]
    ]
    outliers += [(text, None, "en") for text in generate_texts(8, " ")]
    rows = [(id, *row) for id, row in enumerate(inliers)] + [(None, *inliers[0])] * 2
    docs = create_small_df(
        spark, rows + [(-1, *row) for row in outliers], GROUPED_SCHEMA
    )
    extra_columns = dict.fromkeys(
        ["kept", "n_words", "row", "key_0", "a.b"], lit("mine")
    )
    filtered = keep_quality_documents(docs.withColumns(extra_columns))
    assert get_physical_plan(filtered).count("ArrowEvalPython") == 1
    assert_rows_equal(filtered, [(*row, *["mine"] * 5) for row in rows])


def test_base_rules_handle_boundary_values_and_empty_input(spark):
    def make_text(n_words, repeats):
        return " ".join(
            ["a", "b", "c", "d", "e"] * repeats
            + [f"w{n}" for n in range(n_words - 5 * repeats)]
        )

    empty_df = with_statistics(create_small_df(spark, [], GROUPED_SCHEMA))
    rules = QualityRules.fit(empty_df)
    assert rules.judge(empty_df).collect() == []
    rows = [
        (n, make_text(n, repeats), "en", "web")
        for n, repeats in ((9, 0), (10, 0), (49, 2), (50, 2))
    ]
    actual = rules.judge(
        with_statistics(create_small_df(spark, rows, GROUPED_SCHEMA))
    ).select("doc_id", "base_failed", "kept")
    assert_rows_equal(
        actual,
        [(9, True, False), (10, False, True), (49, True, False), (50, False, True)],
    )


def test_rules_keep_clean_documents_and_reject_low_quality_documents(
    spark, supplied_tables
):
    verdicts = quality_verdicts(spark, supplied_tables).toPandas()
    assert len(verdicts) == len(read_arrow(supplied_tables, "documents"))
    labelled = verdicts[~verdicts.base_failed].merge(
        read_arrow(supplied_tables, "labels").to_pandas()
    )
    low_quality_pass_rate, clean_pass_rate = labelled.groupby("quality").kept.mean()
    assert clean_pass_rate >= 0.995 and low_quality_pass_rate <= 0.1


def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, supplied_tables, tmp_path
):
    result = quality_scores(spark, supplied_tables)
    scored = result.toPandas()
    labels = read_arrow(supplied_tables, "labels").to_pandas()
    assert scored.held_out.equals(
        scored.doc_id.map(lambda id: zlib.crc32(str(id).encode()) % 3 == 1)
    )
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    holdout = scored[scored.held_out].merge(labels)
    assert (holdout.predicted == holdout.quality).mean() >= 0.97
    assert pairwise_auc(holdout.quality, holdout.score) >= 0.95

    labels.loc[labels.doc_id.isin(holdout.doc_id), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    texts = read_arrow(supplied_tables, "documents").select(["doc_id", "text"])
    texts.to_pandas().to_parquet(tmp_path / "documents.parquet")
    assert_rows_equal(quality_scores(spark, str(tmp_path)), result)


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(
    spark, supplied_tables, tmp_path
):
    docs, labels = (
        read_table(spark, supplied_tables, name) for name in ("documents", "labels")
    )
    labelled = with_statistics(docs).join(labels, "doc_id")
    QualityClassifier.fit(labelled, "quality", pooling=0.25, shrinkage=0.5).save(
        spark, f"{tmp_path}/model.json"
    )
    scored = QualityClassifier.load(spark, f"{tmp_path}/model.json").score(
        labelled, temperature=1
    )
    x, y, scores = map(
        np.array,
        zip(
            *scored.select(
                array(*discriminant._features()), "quality", "score"
            ).collect()
        ),
    )
    covariances = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(covariances, axis=0, weights=np.bincount(y))
    log_densities = []
    for label, class_cov in enumerate(covariances):
        shrunk_cov = (
            0.375 * class_cov
            + 0.125 * pooled_cov
            + np.diag(0.5 * np.diag(pooled_cov) + 1e-6)
        )
        centred = x - x[y == label].mean(axis=0)
        distance = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        log_densities.append(
            np.log((y == label).sum() + 1)
            - (distance + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    np.testing.assert_allclose(
        scores, np.exp(log_densities[1] - np.logaddexp(*log_densities)), atol=1e-7
    )


@pytest.mark.parametrize(
    ("labels", "prior"), [([], 0.5), ([1, 1, None, 7], 0.75), ([0, 1, 1, 0], None)]
)
def test_classifier_scores_all_documents_with_degenerate_training_data(
    spark, labels, prior
):
    texts = [None, "", "same", "same", random_prose(random.Random(3), 100_000)]
    train = create_small_df(spark, zip(texts, labels), "text string, x int")
    classifier = QualityClassifier.fit(with_statistics(train), "x")
    docs = documents(spark, list(enumerate(texts))).withColumn("score", lit("mine"))
    scores = [
        row.score
        for row in classifier.score(with_statistics(docs), temperature=1)
        .select("score")
        .collect()
    ]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert prior is None or scores == pytest.approx([prior] * len(texts))
    assert classifier.score(with_statistics(docs.limit(0))).collect() == []
