"""Test that trees trained on sparse vectors choose the same splits as an exhaustive dense search."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from moodmill.models import trees
from moodmill.models.tfidf import Forest
from moodmill.models.trees import Trees, bootstrap_counts
from moodmill.storage.runs import publish
from tests.support import collect_sorted_tuples


def create_sparse_vectors_df(spark, features, labels, width=None):
    """Create a labeled DataFrame with the rows of `features` as sparse vectors, zero-padded to `width`."""
    width = width or features.shape[1]
    rows = [
        (
            row_no,
            int(label),
            4 * int(label),
            Vectors.sparse(width, *row.nonzero(), row[row > 0]),
        )
        for row_no, (row, label) in enumerate(zip(features, labels))
    ]
    return spark.createDataFrame(rows, ["row_no", "label", "polarity", "features"])


@pytest.fixture(scope="module")
def examples():
    """Return a matrix of nine low-cardinality features with some all-zero rows, and noisy labels."""
    rng = np.random.default_rng(3)
    features = rng.choice([0, 0, 0, 0, 0, 0, 0, 0.1, 0.25, 0.7, 1], (400, 9))
    return (
        features,
        features[:, :4].sum(1) - features[:, 4:8].sum(1) + rng.normal(0, 0.3, 400) > 0,
    )


def weighted_gini_impurity(labels, sample_weights):
    return (
        2
        * sample_weights[labels].sum()
        * sample_weights[~labels].sum()
        / max(sample_weights.sum(), 1)
    )


def compute_node_masks(nodes, features):
    """Yield each node of a single tree with a boolean mask of the rows that reach it."""
    pending_masks = {(0, 0): np.ones(len(features), bool)}
    for node in nodes.sort_values("level").itertuples():
        node_mask = pending_masks.pop((node.level, node.place))
        if node.feature >= 0:
            above_threshold = features[:, node.feature] > node.threshold
            pending_masks[node.level + 1, node.place] = node_mask & ~above_threshold
            pending_masks[node.level + 1, node.place + 2**node.level] = (
                node_mask & above_threshold
            )
        yield node, node_mask
    assert not pending_masks


def test_single_tree_splits_minimize_gini_impurity(spark, examples):
    features, labels = examples
    tree = Trees.grow(
        create_sparse_vectors_df(spark, *examples), ["row_no"], 1, 4, 1024, 7
    )
    assert tree.nodes["level"].max() == 4
    candidate_splits = [
        column > threshold for column in features.T for threshold in np.unique(column)
    ]
    for node, node_mask in compute_node_masks(tree.nodes, features):
        chosen_split = (
            features[:, node.feature] > node.threshold
            if node.feature >= 0
            else node_mask
        )
        chosen_impurity, *candidate_impurities = (
            weighted_gini_impurity(labels, node_mask & split)
            + weighted_gini_impurity(labels, node_mask & ~split)
            for split in [chosen_split, *candidate_splits]
        )
        assert node.level == 4 or chosen_impurity == pytest.approx(
            min(candidate_impurities)
        )


def test_node_counts_and_reloaded_predictions_match_brute_force(
    spark, examples, tmp_path
):
    (features, labels), df = examples, create_sparse_vectors_df(spark, *examples)
    hashed_rows = collect_sorted_tuples(
        df.selectExpr("row_no", "xxhash64('bootstrap:7', row_no)")
    )
    row_hashes = np.array([row_hash for _, row_hash in hashed_rows])
    forest = Forest(Trees.grow(df, ["row_no"], 12, 3, 3, 7), (0, 4))
    probabilities = np.zeros(len(labels))
    for tree_id, nodes in forest.trees.nodes.groupby("tree"):
        sample_weights = bootstrap_counts(row_hashes, tree_id, 12)
        for node, node_mask in compute_node_masks(nodes, features):
            assert (node.n0, node.n1) == (
                sample_weights[node_mask & ~labels].sum(),
                sample_weights[node_mask & labels].sum(),
            )
            probabilities += (
                (node.feature < 0) * node_mask * node.n1 / (node.n0 + node.n1) / 12
            )
    with publish(spark, str(tmp_path)) as run:
        metadata = forest.save(run)
    actual = collect_sorted_tuples(
        Forest.read(run, metadata).predict(df).select("row_no", "predicted")
    )
    assert actual == list(enumerate(4 * (probabilities > 0.5)))


def test_bootstrap_samples_are_poisson_and_independent():
    counts_a, counts_b = (
        bootstrap_counts(np.arange(200_000), tree_id, 2) for tree_id in (0, 1)
    )
    assert (counts_a.mean(), counts_a.var(), (counts_a == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), rel=0.02
    )
    assert abs(np.corrcoef(counts_a, counts_b)[0, 1]) < 0.01


def test_trees_are_independent_of_partitioning_and_pass_count(
    spark, examples, monkeypatch
):
    df = create_sparse_vectors_df(spark, *examples)
    expected = Trees.grow(df.coalesce(1), ["row_no"], 4, 3, 8, 7).nodes
    monkeypatch.setattr(trees, "_COUNTERS_PER_PASS", 300)
    monkeypatch.setattr(trees, "_NODES_AT_ONCE", 1)
    assert Trees.grow(df.repartition(5), ["row_no"], 4, 3, 8, 7).nodes.equals(expected)


def test_predicts_majority_class_for_empty_feature_vectors(spark):
    df = create_sparse_vectors_df(spark, np.zeros((60, 1)), np.arange(60) >= 10)
    forest = Forest.fit(df, ["row_no"], 5, 5, 32, 7)
    assert collect_sorted_tuples(forest.predict(df).select("predicted").distinct()) == [
        (4,)
    ]


def test_training_reads_only_nonzero_features(spark, examples):
    features, labels = (np.concatenate([array] * 10) for array in examples)
    df = create_sparse_vectors_df(spark, features, labels, width=2500)
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "growing")
    try:
        Forest.fit(df, ["row_no"], 20, 2, 32, 7)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("growing"))
    # In a long session, Spark may already have evicted skipped stages from the status store.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    max_input_bytes = max(
        status_store.lastStageAttempt(stage_id).inputBytes() for stage_id in stage_ids
    )
    assert 0 < max_input_bytes < 200 * len(labels)


def test_forest_loads_and_predicts_from_saved_spark_ml_model(spark, examples, tmp_path):
    df = create_sparse_vectors_df(spark, *examples)
    model = RandomForestClassifier(numTrees=3, maxDepth=2, seed=7).fit(df).copy()
    with publish(spark, str(tmp_path)) as run:
        model.write().save(run.path("trees"))
    forest = Forest.read(run, {"labels": [0, 4], "has_trees": True})
    expected_df = model.transform(df).selectExpr("row_no", "int(4 * prediction)")
    assert collect_sorted_tuples(
        forest.predict(df).select("row_no", "predicted")
    ) == collect_sorted_tuples(expected_df)
