import pytest
from pyspark.sql.functions import col

from moodmill.operators import sampling
from moodmill.plans import sampling as queries
from tests.support import assert_plausible_count, read_rows, collect_sorted_tuples


def assert_uniform_sample(posts, sampled_ids, fraction):
    """Assert that about `fraction` of rows are sampled overall, per class and per row_no decile."""
    row_ids = sorted(post["row_no"] for post in posts)
    decile_size = len(row_ids) // 10
    groups = [
        row_ids,
        *(row_ids[i * decile_size : (i + 1) * decile_size] for i in range(10)),
    ]
    groups += [
        [post["row_no"] for post in posts if post["polarity"] == label]
        for label in (0, 4)
    ]
    for group in groups:
        assert_plausible_count(
            len(sampled_ids.intersection(group)), len(group), fraction
        )


@pytest.fixture(scope="module")
def posts(medium_dir):
    return read_rows(medium_dir, "labeled_posts")


def test_approximate_samples(spark, medium_dir, posts):
    rows = queries.sample_posts_approx(spark, medium_dir).collect()
    assert {row[1:] for row in rows} <= {
        (p["row_no"], p["polarity"], p["tweet"]) for p in posts
    }
    for size in (2000, 20000):
        sampled_ids = {row.row_no for row in rows if row.sample_size == size}
        assert_uniform_sample(posts, sampled_ids, min(size / len(posts), 1))


def test_exact_sample(spark, medium_dir, posts):
    sampled_ids = [
        row.row_no for row in queries.sample_posts_exact(spark, medium_dir).collect()
    ]
    assert len(sampled_ids) == len(set(sampled_ids)) == 10_000
    assert_uniform_sample(posts, set(sampled_ids), 10_000 / len(posts))


def test_random_split(spark, medium_dir, posts):
    rows = queries.split_posts_random(spark, medium_dir).collect()
    assert sorted(row.row_no for row in rows) == sorted(
        post["row_no"] for post in posts
    )
    assert_uniform_sample(posts, {row.row_no for row in rows if row.holdout}, 0.3)


def test_exact_split(spark, medium_dir, posts):
    rows = queries.split_posts_exact(spark, medium_dir).collect()
    holdout_ids = {row.row_no for row in rows if row.holdout}
    assert len(rows) == len(posts) == 2 * len(holdout_ids)
    assert_uniform_sample(posts, holdout_ids, 0.5)


@pytest.mark.parametrize(
    "draw, amount",
    [
        (sampling.sample_approx, 100),
        (sampling.sample_exact, 100),
        (sampling.split_random, 0.3),
        (sampling.split_exact, 0.3),
    ],
)
def test_sampling_depends_on_seed_not_partitioning(spark, draw, amount):
    df = spark.range(500)
    baseline = collect_sorted_tuples(draw(df, ["id"], amount))
    assert (
        collect_sorted_tuples(
            draw(df.repartition(7).sortWithinPartitions(-df.id), ["id"], amount)
        )
        == baseline
    )
    assert collect_sorted_tuples(draw(df, ["id"], amount, seed=7)) != baseline


@pytest.mark.parametrize("draw", [sampling.sample_approx, sampling.sample_exact])
@pytest.mark.parametrize("size", [0, 50, 51])
def test_size_zero_and_oversized_samples_return_all_rows(spark, draw, size):
    assert draw(spark.range(50), ["id"], size).count() == 50


@pytest.mark.parametrize(
    "total, fraction, expected",
    [(15, 0.2, 3), (16, 0.2, 4), (1, 0.5, 1), (0, 0.5, 0), (9, 0, 0)],
)
def test_exact_holdout_size_rounds_up(spark, total, fraction, expected):
    split_df = sampling.split_exact(spark.range(total), ["id"], fraction)
    assert split_df.filter("holdout").count() == expected


def test_multi_pass_exact_sample_matches_single_pass(spark, monkeypatch):
    df = spark.range(30_000).select((col("id") % 3).cast("string").alias("part"), "id")
    single_pass_rows = collect_sorted_tuples(
        sampling.sample_exact(df, ["part", "id"], 12_345)
    )
    monkeypatch.setattr(sampling, "_SORTABLE_ROWS", 1)
    assert (
        collect_sorted_tuples(sampling.sample_exact(df, ["part", "id"], 12_345))
        == single_pass_rows
    )
    assert len(single_pass_rows) == 12_345


def test_split_is_independent_of_upstream_sampling(spark):
    sample_df = sampling.sample_approx(spark.range(50_000), ["id"], 5000)
    holdout_df = sampling.split_random(sample_df, ["id"], 0.3).filter("holdout")
    assert_plausible_count(holdout_df.count(), sample_df.count(), 0.3)


def test_rejects_invalid_fraction_and_sample_size(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.split_random(spark.range(1), ["id"], 30)
    with pytest.raises(ValueError, match="negative"):
        sampling.sample_exact(spark.range(1), ["id"], -1)
