import csv
import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from moodmill import schemas
from moodmill.jobs import post_store, preparation, scoring, training
from moodmill.models.hashed_bayes import HashedBayes, read_model_parameters
from moodmill.models.tfidf import Forest
from moodmill.plans import post_store as store_queries
from moodmill.plans import scoring as scoring_queries
from moodmill.plans import training as training_queries
from moodmill.plans.data_folder import (
    fit_and_save_hashed_model,
    table,
    get_training_paths,
)
from moodmill.plans.evaluation import CLASSIFICATION_REPORT_SQL, THRESHOLD_SWEEP_SQL
from moodmill.plans.features import COUNT_VECTORS_SQL, TFIDF_VECTORS_SQL
from moodmill.plans.streams import RELAY_STORE_SQL
from moodmill.storage.runs import get_latest_run
from tests import brute_force
from tests.support import (
    add_parquet_file,
    assert_plausible_count,
    assert_same_rows,
    create_df,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)


def assert_holdout_scores(rows, features_by_key, fit):
    """Assert that holdout predictions match a model trained by `fit` on the remaining rows."""
    rows_by_key = {
        row[: -len(("polarity", "holdout", "predicted", "probability"))]: row
        for row in rows
    }
    assert (
        len(rows) == len(rows_by_key) and rows_by_key.keys() == features_by_key.keys()
    )
    model = fit(
        [
            (row.polarity, features_by_key[key])
            for key, row in rows_by_key.items()
            if not row.holdout
        ]
    )
    for key, row in rows_by_key.items():
        expected = model.verdict(features_by_key[key]) if row.holdout else (None, None)
        assert (row.predicted, row.probability) == pytest.approx(expected)


def read_csv_rows(directory):
    rows = []
    for path in Path(directory.removeprefix("file:")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture(scope="module")
def updated_model(data_dir, training_posts, stop_words):
    new_posts = brute_force.parse_archived_posts(
        read_rows(data_dir, "post_archives"), "training"
    )
    return brute_force.HashedBayes(
        training_posts
        + brute_force.build_labeled_examples(new_posts.values(), stop_words)
    )


def assert_parameters(rows, model):
    assert sorted(row[:2] for row in rows) == sorted(
        (label, bucket) for label in (0, 4) for bucket in model.vocabulary
    )
    for label, bucket, *values in rows:
        count = model.counts[label][bucket]
        log_likelihood = model.log_likelihood(label, bucket)
        assert values == pytest.approx(
            [count, model.log_prior(label), log_likelihood], rel=1e-12
        )


def test_hashed_training_scores_holdout(spark, data_dir, stop_words):
    posts = [p for p in read_rows(data_dir, "labeled_posts") if p["polarity"] in (0, 4)]
    tokens = {
        (p["row_no"],): brute_force.tokenize(p["tweet"], stop_words) for p in posts
    }
    rows = training_queries.train_sentiment_model(spark, data_dir).collect()
    assert_plausible_count(sum(row.holdout for row in rows), len(rows), 0.3)
    assert_holdout_scores(rows, tokens, brute_force.HashedBayes)


def test_retraining_on_sample_replaces_saved_model(spark, data_dir):
    model_path = fit_and_save_hashed_model(spark, data_dir)
    run = training.train_hashed_model(
        spark, *get_training_paths(data_dir), model_path, sample_size=400
    )
    rows = run.tables["predictions"].collect()
    is_correct = [row.predicted == row.polarity for row in rows if row.holdout]
    summary = get_latest_run(spark, model_path).summary
    assert 300 < len(rows) < 500
    assert HashedBayes.load(spark, model_path).counts.posts.sum() == len(rows) - len(
        is_correct
    )
    assert (summary["total"], summary["correct"]) == (len(is_correct), sum(is_correct))
    assert summary["accuracy"] == sum(is_correct) / len(is_correct)
    assert {row["label_predicted"] for row in read_csv_rows(run.path("labels"))} == {
        "0",
        "4",
    }


def test_presence_training_scores_holdout(spark, data_dir, stop_words):
    posts = brute_force.parse_archived_posts(
        read_rows(data_dir, "post_archives"), "training"
    )
    tokens = {
        key: brute_force.tokenize(post["tweet"], stop_words)
        for key, post in posts.items()
        if post["polarity"] != 2
    }
    rows = training_queries.train_presence_model(spark, data_dir).collect()
    assert sum(row.holdout for row in rows) == math.ceil(len(rows) / 2)
    assert_holdout_scores(rows, tokens, brute_force.PresenceBayes)


def test_presence_training_uses_exact_sample_size_and_saves_reports(
    spark, data_dir, tmp_path
):
    sources = table(data_dir, "post_archives"), table(data_dir, "stop_words")
    run = training.train_word_model_on_archives(spark, *sources, str(tmp_path), 50, 0.4)
    assert run.tables["predictions"].count() == 50
    assert run.summary["total"] == 20
    assert sum(row.n for row in run.tables["confusion_matrix"].collect()) == 20
    assert (
        run.tables["classification_report"]
        .filter("row_name = 'macro avg'")
        .first()
        .support
        == 20
    )
    assert run.summary["unreadable"] >= 3 and run.summary["rejected"] > 0


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(preparation.build_count_vectors, COUNT_VECTORS_SQL, id="counts"),
        pytest.param(preparation.build_tfidf_vectors, TFIDF_VECTORS_SQL, id="tfidf"),
    ],
)
def test_vector_jobs_write_vectors_and_vocabulary(
    spark, data_dir, tmp_path, job, statement
):
    outputs = job(spark, *get_training_paths(data_dir), str(tmp_path)).tables
    expected = run_sql(data_dir, statement)
    assert_same_rows(outputs["vectors"], expected)
    assert_same_rows(
        outputs["vocabulary"].select("term"), expected.group_by("term").aggregate([])
    )


def test_tfidf_bayes_scores_holdout(spark, data_dir):
    weights = defaultdict(dict)
    for entry in run_sql(data_dir, TFIDF_VECTORS_SQL).to_pylist():
        weights[entry["row_no"]][entry["term"]] = entry["weight"]
    n_terms = len(set().union(*weights.values()))
    posts = [p for p in read_rows(data_dir, "labeled_posts") if p["polarity"] in (0, 4)]
    features = {(post["row_no"],): weights[post["row_no"]] for post in posts}
    rows = training_queries.train_tfidf_bayes(spark, data_dir).collect()
    assert sum(row.holdout for row in rows) == math.ceil(len(rows) / 4)
    assert_holdout_scores(
        rows, features, lambda examples: brute_force.WeightedBayes(examples, n_terms)
    )


def test_forest_beats_majority_baseline(spark, medium_dir):
    rows = training_queries.train_tfidf_forest(spark, medium_dir).collect()
    holdout = [row for row in rows if row.holdout]
    majority_count = max(Counter(row.polarity for row in holdout).values())
    correct = sum(row.predicted == row.polarity for row in holdout)
    assert len(holdout) == math.ceil(len(rows) / 5)
    assert all((row.predicted in (0, 4)) == row.holdout for row in rows)
    assert (correct - majority_count) / len(holdout) >= 0.08


def test_forest_is_independent_of_partitioning_and_holdout_labels(
    spark, data_dir, tmp_path
):
    posts_path, stop_words = get_training_paths(data_dir)

    def train_and_predict(source):
        run = training.train_tfidf_forest(
            spark, source, stop_words, f"{tmp_path}/out", trees=20
        )
        return collect_sorted_tuples(run.tables["predictions"].drop("polarity"))

    expected = train_and_predict(posts_path)
    is_held_out = col("row_no").isin(
        [row_no for row_no, holdout, _ in expected if holdout]
    )
    flipped = when(is_held_out, 4 - col("polarity")).otherwise(col("polarity"))
    altered = (
        spark.read.parquet(posts_path).withColumn("polarity", flipped).repartition(3)
    )
    altered.write.parquet(f"{tmp_path}/altered")
    assert train_and_predict(f"{tmp_path}/altered") == expected


def test_incremental_update_matches_full_retraining(spark, data_dir, updated_model):
    assert_parameters(
        training_queries.update_bayes_model(spark, data_dir).collect(), updated_model
    )


def test_incremental_update_applies_each_archive_once(
    spark, data_dir, tmp_path, updated_model
):
    archives = read_rows(data_dir, "post_archives")
    model_path = fit_and_save_hashed_model(spark, data_dir)
    # Synthetic data: the first archive is truncated in the first batch.
    truncated = archives[0] | {"zip_bytes": archives[0]["zip_bytes"][:50]}
    first_batch = add_parquet_file(
        tmp_path, pa.Table.from_pylist([truncated, *archives[1::2]])
    )
    for source in (first_batch, table(data_dir, "post_archives"), first_batch):
        run = training.update_hashed_model(spark, model_path, source)
    assert_parameters(read_model_parameters(run).collect(), updated_model)


def test_classify_test_posts_exports_and_stores_idempotently(
    spark, data_dir, hashed_model, tmp_path
):
    paths = (
        hashed_model,
        table(data_dir, "test_posts"),
        f"{tmp_path}/out",
        f"{tmp_path}/store",
    )
    for _ in range(2):
        run = scoring.classify_test_posts(spark, *paths)
    rows = sorted(run.tables["predictions"].collect())
    latest_by_id = {str(row.tweet_id): row for row in rows if row.tweet_id is not None}
    stored = scoring.open_test_collection(spark, f"{tmp_path}/store").read()
    assert collect_sorted_tuples(stored.drop("probability")) == sorted(
        (key, row.created_at, row.screen_name, row.tweet, str(row.predicted))
        for key, row in latest_by_id.items()
    )
    assert run.summary["total"] == sum(row.polarity is not None for row in rows)
    assert run.summary["correct"] == sum(row.polarity == row.predicted for row in rows)
    exported = Counter(
        (record["tweet"], record["predicted"])
        for record in read_csv_rows(run.path("export"))
    )
    assert exported == Counter((row.tweet or "", str(row.predicted)) for row in rows)


def test_single_scoring_run_produces_all_reports(
    spark, data_dir, hashed_model, tmp_path
):
    posts_path = table(data_dir, "test_posts")
    reports = scoring.report_on_test_posts(
        spark, hashed_model, posts_path, str(tmp_path)
    ).tables
    assert_same_rows(
        reports["classification_report"], run_sql(data_dir, CLASSIFICATION_REPORT_SQL)
    )
    assert_same_rows(reports["threshold_sweep"], run_sql(data_dir, THRESHOLD_SWEEP_SQL))


def test_archived_test_posts_match_brute_force(
    spark, data_dir, training_posts, stop_words
):
    posts = brute_force.parse_archived_posts(
        read_rows(data_dir, "post_archives"), "test"
    )
    model = brute_force.PresenceBayes(training_posts)
    rows = scoring_queries.classify_archived_test_posts(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(posts)
    for row in rows:
        post = posts[row[:3]]
        best_label, probability = model.verdict(
            brute_force.tokenize(post["tweet"], stop_words)
        )
        assert row[3:6] == (post["polarity"], post["tweet_id"], post["tweet"])
        assert row[6:] == pytest.approx(
            (best_label if probability > 0.7 else 2, probability)
        )


def test_repeated_search_upserts_documents(spark, data_dir, word_model, tmp_path):
    paths = (
        table(data_dir, "post_feed"),
        word_model,
        f"{tmp_path}/store",
        f"{tmp_path}/out",
    )
    store = post_store.open_post_store(spark, f"{tmp_path}/store")
    first = post_store.search_and_store(spark, "Vaccine", *paths, fetch_size=5).summary
    before = collect_sorted_tuples(store.read())
    second = post_store.search_and_store(spark, "Vaccine", *paths, fetch_size=7).summary
    assert (first["inserted"], first["replaced"]) == (5, 0)
    assert (second["inserted"], second["replaced"]) == (2, 5)
    assert set(before) < set(collect_sorted_tuples(store.read()))
    assert re.search(r"/outbound_\d{8}_\d{6}$", first["export"])
    assert [len(read_csv_rows(summary["export"])) for summary in (first, second)] == [
        5,
        7,
    ]


@pytest.mark.parametrize("keyword", [None, "", " \t"])
def test_blank_keyword_is_rejected_before_any_write(
    spark, word_model, tmp_path, keyword
):
    paths = "never read", word_model, f"{tmp_path}/store", f"{tmp_path}/out"
    with pytest.raises(ValueError, match="keyword"):
        post_store.search_and_store(spark, keyword, *paths)
    assert not list(tmp_path.iterdir())


def test_rescoring_matches_brute_force(spark, data_dir, updated_model, stop_words):
    stored = {
        post["_id"]: post for post in run_sql(data_dir, RELAY_STORE_SQL).to_pylist()
    }
    rows = store_queries.rescore_store(spark, data_dir).collect()
    assert sorted(row[0] for row in rows) == sorted(stored)
    for key, old_label, new_label, probability, changed in rows:
        best_label, expected_prob = updated_model.verdict(
            brute_force.tokenize(stored[key]["tweet"], stop_words)
        )
        assert (old_label, new_label) == (
            stored[key]["polarity"],
            str(2 if expected_prob < 0.7 else best_label),
        )
        assert probability == pytest.approx(expected_prob) and changed == (
            old_label != new_label
        )


def test_rescoring_updates_only_prediction_columns(spark, hashed_model, tmp_path):
    store = post_store.open_post_store(spark, f"{tmp_path}/store")
    text = "love happy " * 50
    store.offer(
        create_df(
            spark, schemas.STORED_POSTS, [("1", "", None, "ann", text, "0", 0.75, 9)]
        )
    )
    run = post_store.rescore_store(
        spark, hashed_model, store.location, f"{tmp_path}/out"
    )
    assert run.summary == {"documents": 1, "changed": 1}
    assert collect_sorted_tuples(store.read()) == [
        ("1", "", None, "ann", text, "4", 1.0, 9)
    ]

    post_store.push_store(spark, store.location, "orc", [f"path={tmp_path}/pushed"])
    assert collect_sorted_tuples(
        spark.read.orc(f"{tmp_path}/pushed")
    ) == collect_sorted_tuples(store.read().drop("arrival_id"))


def test_reloaded_tfidf_bayes_matches_brute_force(spark, data_dir, stop_words):
    def count_terms(post):
        return Counter(
            re.findall(r"\w\w+", brute_force.light_clean(post["tweet"], stop_words))
        )

    posts = [p for p in read_rows(data_dir, "labeled_posts") if p["polarity"] in (0, 4)]
    doc_freqs = Counter(run_sql(data_dir, TFIDF_VECTORS_SQL)["term"].to_pylist())
    idf = {
        term: math.log((len(posts) + 1) / (count + 1)) + 1
        for term, count in doc_freqs.items()
    }

    def compute_tfidf(post):
        raw_weights = {
            term: count * idf[term]
            for term, count in count_terms(post).items()
            if term in idf
        }
        return {
            term: weight / math.hypot(*raw_weights.values())
            for term, weight in raw_weights.items()
        }

    model = brute_force.WeightedBayes(
        [(p["polarity"], compute_tfidf(p)) for p in posts], len(idf)
    )
    test_posts = sorted(
        read_rows(data_dir, "test_posts"), key=lambda post: post["row_no"]
    )
    actual = collect_sorted_tuples(
        scoring_queries.classify_with_tfidf_bayes(spark, data_dir)
    )
    for row, post in zip(actual, test_posts, strict=True):
        assert row[:3] == (post["row_no"], post["polarity"], len(compute_tfidf(post)))
        assert row[3:] == pytest.approx(model.verdict(compute_tfidf(post)))


def test_reloaded_forest_beats_majority_baseline_on_unseen_posts(spark, medium_dir):
    rows = scoring_queries.classify_with_tfidf_forest(spark, medium_dir).collect()
    assert len(rows) == len(read_rows(medium_dir, "test_posts"))
    assert {row.predicted for row in rows} == {0, 4}
    labeled = [row for row in rows if row.polarity in (0, 4)]
    majority_count = max(Counter(row.polarity for row in labeled).values())
    assert sum(
        row.predicted == row.polarity for row in labeled
    ) - majority_count >= 0.08 * len(labeled)


def test_forest_with_capped_training_rows_scores_full_holdout(
    spark, data_dir, tmp_path, monkeypatch
):
    original_fit, sizes = Forest.fit, []
    monkeypatch.setattr(
        Forest,
        "fit",
        lambda *args: sizes.append(args[0].count()) or original_fit(*args),
    )
    settings = {"trees": 3, "max_training_rows": 100}
    run = training.train_tfidf_forest(
        spark, *get_training_paths(data_dir), str(tmp_path), **settings
    )
    assert sizes == [100]
    assert run.summary["total"] == math.ceil(run.tables["predictions"].count() / 5)


def test_tuning_matches_brute_force_and_saves_best_model(
    spark, data_dir, stop_words, tmp_path
):
    posts = read_rows(data_dir, "labeled_posts")
    folds = [[p for p in posts if p["row_no"] % 5 == fold] for fold in range(5)]
    folds = [brute_force.build_labeled_examples(fold, stop_words) for fold in folds]
    expected, total_correct = [], Counter()
    for smoothing in (0.01, 0.1, 1, 10):
        for fold_index, fold in enumerate(folds):
            training_examples = sum(folds[:fold_index] + folds[fold_index + 1 :], [])
            model = brute_force.HashedBayes(training_examples, smoothing)
            correct = sum(model.verdict(words)[0] == label for label, words in fold)
            expected.append(
                (smoothing, fold_index, len(fold), correct, correct / len(fold))
            )
            total_correct[smoothing] += correct
    best_smoothing = max(total_correct, key=total_correct.get)
    actual = collect_sorted_tuples(
        training_queries.tune_sentiment_model(spark, data_dir)
    )
    assert actual == [(*trial, trial[0] == best_smoothing) for trial in expected]

    training.tune_hashed_model(
        spark, *get_training_paths(data_dir), str(tmp_path), [0.25], folds=2
    )
    saved_params = read_model_parameters(get_latest_run(spark, str(tmp_path))).collect()
    assert_parameters(saved_params, brute_force.HashedBayes(sum(folds, []), 0.25))


def test_counts_valid_and_rejected_lines_in_malformed_latin_1_files(
    spark, data_dir, tmp_path
):
    # Synthetic data: valid lines mixed with a header row, an unclosed quote and missing fields.
    contents = {
        "training.csv": "label,id\r\n4,1,d,q,u,café\r\n\n0,2,d,q,u,thé\n" * 9,
        "test.csv": '4,3,d,q,u,"café, ""oui"""\n4,4,d,q,u,"open\n2,5,d,q,u,\n0,6,d',
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    sources = *(f"{tmp_path}/{name}" for name in contents), table(
        data_dir, "stop_words"
    )
    run = training.train_and_test_on_files(spark, *sources, f"{tmp_path}/out")
    assert run.summary["training"] == {"good": 18, "rejected": 9}
    assert run.summary["test"] == {"good": 2, "rejected": 2}
    assert (run.summary["total"], run.summary["correct"]) == (2, 2)
    exported = sorted(
        (row["tweet"], row["predicted"]) for row in read_csv_rows(run.path("export"))
    )
    assert exported == [("", "2"), ('café, "oui"', "4")]
