from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from moodmill.jobs import recommendations
from moodmill.models.factors import Census, FactorModel, FactorSettings
from moodmill.models.recommend import recommend_for_everyone
from moodmill.plans import ratings as queries
from moodmill.plans.data_folder import table
from moodmill.storage.runs import create_scratch_run
from tests.support import (
    assert_plausible_count,
    assert_same_rows,
    create_df,
    run_sql,
    collect_sorted_tuples,
)


def split_factors_by_side(factors):
    sides = {"user": {}, "movie": {}}
    for row in factors.collect():
        sides[row.side][row.id] = np.array(row.factors)
    return sides


def compute_loss_and_rmse(ratings, users, movies):
    """The penalised squared error, and the root mean squared error."""
    left = np.stack([users[key] for key in ratings.user_id])
    right = np.stack([movies[key] for key in ratings.movie_id])
    squares = (ratings.rating - (left * right).sum(axis=1)) ** 2
    return squares.sum() + 0.01 * (left**2 + right**2).sum(), np.sqrt(squares.mean())


def assert_good_factors(factors, ratings):
    counts = {(row.side, row.id): row.n_ratings for row in factors.collect()}
    assert counts == Counter(
        (side, key) for side in ("user", "movie") for key in ratings[f"{side}_id"]
    )
    users, movies = split_factors_by_side(factors).values()
    solved = {}
    for user, own in ratings.groupby("user_id"):
        rated = np.stack([movies[key] for key in own.movie_id])
        gram = rated.T @ rated + 0.01 * len(own) * np.eye(10)
        solved[user] = np.linalg.solve(gram, rated.T @ own.rating)
    reached, error = compute_loss_and_rmse(ratings, users, movies)
    assert compute_loss_and_rmse(ratings, solved, movies)[0] > 0.999 * reached
    assert error <= 0.7 * ratings.rating.std()


def assert_top_recommendations(rows, factors, titles):
    """`rows` are one user's recommendations."""
    users, movies = factors.values()
    scores = {
        movie: vector @ users[rows[0].user_id] for movie, vector in movies.items()
    }
    rows = sorted(rows, key=lambda row: row.place)
    assert [row.place for row in rows] == list(range(1, 11))
    assert len({row.movie_id for row in rows}) == 10
    assert [row.score for row in rows] == pytest.approx(
        sorted(scores.values())[:-11:-1]
    )
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.movie_id] for row in rows]
    )
    assert [row.title for row in rows] == [titles.get(row.movie_id) for row in rows]


@pytest.fixture(scope="module")
def ratings(data_dir):
    return run_sql(data_dir, queries.VALID_RATINGS_SQL)


@pytest.fixture(scope="module")
def titles(data_dir):
    return dict(zip(*run_sql(data_dir, queries.MOVIE_TITLES_SQL).to_pydict().values()))


@pytest.fixture(scope="module")
def sources(data_dir):
    return table(data_dir, "rating_lines"), table(data_dir, "title_lines")


def test_factors_fit_the_ratings_and_repeat(spark, data_dir, ratings):
    factors = queries.als_factors(spark, data_dir)
    assert_good_factors(factors, ratings.to_pandas())
    assert collect_sorted_tuples(
        queries.als_factors(spark, data_dir)
    ) == collect_sorted_tuples(factors)


def test_a_hot_movie_is_spread_over_the_tasks_and_still_fits(spark, ratings):
    fans = spark.range(len(ratings)).selectExpr(
        "id + 1099511627776", "1L", "double(id % 5 + 1)"
    )
    skewed = spark.createDataFrame(ratings).union(fans)
    laid_out = Census.take(skewed).lay_out(skewed, "movie")
    shares = (
        laid_out.where("movie_id = 1").groupBy(spark_partition_id()).count().collect()
    )
    assert len(shares) == 8 and max(size for _, size in shares) < len(ratings) / 4
    assert_good_factors(
        FactorModel.fit(skewed, create_scratch_run(spark)).table, skewed.toPandas()
    )


def test_the_sums_give_the_same_factors_when_nothing_can_be_broadcast(
    spark, ratings, request
):
    def fit():
        settings = FactorSettings(rank=2, iterations=1)
        model = FactorModel.fit(
            spark.createDataFrame(ratings), create_scratch_run(spark), settings
        )
        return [
            factors
            for *_, factors in collect_sorted_tuples(
                model.table.select("side", "id", "factors")
            )
        ]

    expected = fit()
    request.getfixturevalue("without_broadcasts")
    assert np.allclose(fit(), expected, atol=1e-4)


def test_no_ratings_give_no_factors(spark, ratings):
    model = FactorModel.fit(
        spark.createDataFrame(ratings).limit(0), create_scratch_run(spark)
    )
    assert model.table.count() == 0


def test_one_user_gets_history_and_best_movies(
    spark, data_dir, sources, titles, tmp_path
):
    history = run_sql(data_dir, queries.USER_HISTORY_SQL)
    user = history["user_id"][0].as_py()
    outputs = recommendations.recommend_to_user(
        spark, user, *sources, str(tmp_path)
    ).tables
    assert_same_rows(outputs["history"], history)
    assert_top_recommendations(
        outputs["recommendations"].collect(),
        split_factors_by_side(outputs["factors"]),
        titles,
    )
    assert_same_rows(
        queries.recommend_movies_for_user(spark, data_dir),
        outputs["recommendations"].toArrow(),
    )


def test_a_user_without_ratings_is_refused(spark, sources, tmp_path):
    with pytest.raises(ValueError, match="user -5 has no valid rating"):
        recommendations.recommend_to_user(spark, -5, *sources, str(tmp_path))


def test_every_user_gets_the_best_movies(spark, data_dir, sources, titles, tmp_path):
    outputs = recommendations.recommend_to_everyone(
        spark, *sources, str(tmp_path)
    ).tables
    factors = split_factors_by_side(outputs["factors"])
    rows = outputs["recommendations"].collect()
    assert len(rows) == 10 * len(factors["user"])
    for user in factors["user"]:
        assert_top_recommendations(
            [row for row in rows if row.user_id == user], factors, titles
        )
    assert_same_rows(
        queries.recommend_movies_all_users(spark, data_dir),
        outputs["recommendations"].toArrow(),
    )


@pytest.mark.parametrize("movies_per_tile", [1, 2, 100])
def test_ties_go_to_the_lower_movie_however_the_movies_are_tiled(
    spark, movies_per_tile
):
    users = [("user", 2**40, [1.0, 0.0]), ("user", 2, [0.0, -1.0])]
    movies = [("movie", 30 - at, [1.0 + (at == 1), float(at)]) for at in range(4)]
    factors = create_df(
        spark, "side string, id bigint, factors array<float>", users + movies
    )
    model = FactorModel(factors, {"user": 2, "movie": 4}, rank=2)
    titles = create_df(spark, "movie_id bigint, title string", [(29, "listed")])
    assert collect_sorted_tuples(
        recommend_for_everyone(model, titles, 3, movies_per_tile=movies_per_tile)
    ) == [
        (2, 1, 30, None, 0.0),
        (2, 2, 29, "listed", -1.0),
        (2, 3, 28, None, -2.0),
        (2**40, 1, 29, "listed", 2.0),
        (2**40, 2, 27, None, 1.0),
        (2**40, 3, 28, None, 1.0),
    ]
    assert (
        recommend_for_everyone(
            model, titles, 10, movies_per_tile=movies_per_tile
        ).count()
        == 8
    )


def test_held_out_ratings_are_predicted(spark, medium_dir):
    result = queries.als_holdout_predictions(spark, medium_dir)
    assert_same_rows(
        result.drop("holdout", "predicted"),
        run_sql(medium_dir, queries.VALID_RATINGS_SQL),
    )
    rows = result.toArrow().to_pandas()
    pairs = rows.drop(columns="rating").drop_duplicates()
    training = rows[~rows.holdout]
    known = rows.user_id.isin(training.user_id) & rows.movie_id.isin(training.movie_id)
    scored = rows[rows.holdout & known]
    assert not pairs.duplicated(["user_id", "movie_id"]).any()
    assert_plausible_count(pairs.holdout.sum(), len(pairs), 0.3)
    assert (np.isfinite(rows.predicted) == known).all()
    assert scored.predicted.corr(scored.rating) > 0.1


def test_the_evaluation_reports_errors_beside_those_of_the_mean(
    spark, sources, tmp_path
):
    run = recommendations.evaluate_factors(spark, sources[0], str(tmp_path))
    rows = run.tables["predictions"].toArrow().to_pandas()
    mean = rows[~rows.holdout].rating.mean()
    assert run.summary["unscored_holdout"] == pd.isna(rows.predicted).sum() > 0
    for name, part in (
        ("training", rows[~rows.holdout]),
        ("holdout", rows[rows.holdout].dropna()),
    ):
        for measure, guess in (("rmse", part.predicted), ("rmse_of_mean", mean)):
            error = np.sqrt(((part.rating - guess) ** 2).mean())
            assert run.summary[f"{name}_{measure}"] == pytest.approx(error)
    for name, n_ratings, n_unscored, *figures in run.tables["errors"].collect():
        part = rows[rows.holdout == (name == "holdout")]
        errors = run.summary[f"{name}_rmse"], run.summary[f"{name}_rmse_of_mean"]
        assert (n_ratings, n_unscored) == (len(part), pd.isna(part.predicted).sum())
        assert figures == pytest.approx([mean, *errors])


def test_a_new_file_refreshes_only_its_users_and_only_once(spark, sources, tmp_path):
    folder = tmp_path / "ratings"
    model = str(tmp_path / "model")
    folder.mkdir()
    (folder / "january").write_text("1 10 5\n1 11 1\n2 10 4\n2 11 2\n3 11 3\n")
    before = split_factors_by_side(
        recommendations.train_factors(spark, str(folder), model).tables["factors"]
    )
    (folder / "february").write_text("2 10 1\n4 11 5\n4 11 5\n3 99 1\n5 99 2\n")
    earlier, new = str(folder), f"{folder}/february"
    for _ in range(2):
        run = recommendations.refresh_factors(spark, model, earlier, new, model)
    assert (run.summary["new_ratings"], run.summary["of_unknown_movies"]) == (5, 2)

    rated = {2: [(10, 4), (11, 2), (10, 1)], 4: [(11, 5), (11, 5)]}
    rows = run.tables["factors"].collect()
    assert sorted(row.id for row in rows) == [1, 2, 3, 4, 10, 11]
    for row in rows:
        expected = before[row.side].get(row.id)
        assert row.refreshed == (row.id in rated)
        if row.refreshed:
            movies, values = zip(*rated[row.id])
            fixed = np.stack([before["movie"][movie] for movie in movies])
            gram = fixed.T @ fixed + 0.01 * row.n_ratings * np.eye(10)
            expected = np.linalg.solve(gram, fixed.T @ values)
            assert row.n_ratings == len(values)
        assert np.allclose(row.factors, expected, atol=1e-5)
    best = recommendations.recommend_from_factors(
        spark, model, sources[1], f"{tmp_path}/best"
    )
    assert best.tables["recommendations"].count() == 4 * 2


def test_the_refreshed_recommender_fits_old_and_new_ratings(spark, data_dir, ratings):
    factors = queries.refresh_recommender(spark, data_dir)
    users, movies = split_factors_by_side(factors).values()
    usable = ratings.to_pandas().query("movie_id in @movies")
    counts = dict(factors.where("side = 'user'").select("id", "n_ratings").collect())
    assert counts == Counter(usable.user_id)
    assert 0 < factors.where("refreshed").count() < len(users)
    assert compute_loss_and_rmse(usable, users, movies)[1] <= 0.7 * usable.rating.std()
