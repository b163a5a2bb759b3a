import json

import pytest

from moodmill import cli
from moodmill.streaming import relay
from tests.support import collect_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def run_cli(capsys, *args):
    cli.main(list(map(str, args)))
    return json.loads(capsys.readouterr().out)


def test_trains_and_evaluates_from_csv_files(capsys, tmp_path):
    posts_path, stop_words_path, model_path = (
        tmp_path / name for name in ("posts.csv", "stop.txt", "model")
    )
    posts_path.write_text('4,1,d,q,u,"good, the best"\n0,2,d,q,u,bad and sad\n' * 20)
    stop_words_path.write_text("the\nand\n")
    input_args = "--posts", posts_path, "--stop-words", stop_words_path
    train_report = run_cli(
        capsys, "train-hashed-model", *input_args, "--output", model_path
    )
    output_args = "--output", tmp_path / "out", "--collection", tmp_path / "store"
    test_report = run_cli(
        capsys,
        "classify-test-posts",
        "--model",
        model_path,
        "--posts",
        posts_path,
        *output_args,
    )
    assert train_report["accuracy"] == 1
    assert (test_report["total"], test_report["correct"], test_report["shown"]) == (
        40,
        40,
        "100.00%",
    )


def test_counts_words_in_text_file(spark, capsys, tmp_path):
    book_path = tmp_path / "book.txt"
    book_path.write_text("b a b\n")
    report = run_cli(
        capsys, "count-words", "--books", book_path, "--output", tmp_path / "out"
    )
    words_df = spark.read.parquet(f"{report['folder']}/words")
    assert (
        list(map(tuple, words_df.collect()))
        == collect_sorted_tuples(words_df)
        == [("a", 1), ("b", 2)]
    )


def test_runs_query_by_name(capsys, data_dir, tmp_path):
    path_args = "--data-dir", data_dir, "--output", tmp_path
    assert (
        run_cli(capsys, "run-query", "--name", "limit_customers", *path_args)["n_rows"]
        == 5
    )
    with pytest.raises(SystemExit):
        run_cli(capsys, "run-query", "--name", "stop_words", *path_args)
    assert "choose from accuracy_by_sample_size" in capsys.readouterr().err


def test_options_match_job_signature():
    command = "relay-feed --source a --output b --state c --keywords x y --box -130 -20.5 100 50"
    options = cli.build_parser().parse_args(command.split())
    assert options.job is relay.relay_feed
    assert (options.keywords, options.box) == (["x", "y"], [-130, -20.5, 100, 50])
    assert (options.language, options.batch_seconds) == ("en", 60)


@pytest.mark.parametrize(
    "command, message",
    [
        ("rescore-store --model {0} --collection {0}", "no model has been published"),
        ("export-store --collection {0}", "there is no collection"),
        ("count-words --books {0}", "Path does not exist"),
    ],
)
def test_missing_input_exits_with_clear_error(capsys, tmp_path, command, message):
    with pytest.raises(SystemExit, match="1"):
        run_cli(
            capsys,
            *command.format(tmp_path / "absent").split(),
            "--output",
            tmp_path / "out",
        )
    assert message in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
