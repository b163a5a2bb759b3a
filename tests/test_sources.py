import zlib
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, unix_seconds

from moodmill import schemas
from moodmill.functions.values import format_percentage, parse_post_date
from moodmill.jobs import loading, reports, training
from moodmill.plans import archives
from moodmill.plans.data_folder import table
from moodmill.sources import feed, inputs
from moodmill.sources.archives import select_valid_posts, unpack
from tests import brute_force
from tests.odd_rows import make_post_line, make_zip_archive
from tests.support import (
    add_parquet_file,
    create_arrow_table,
    create_df,
    read_rows,
    collect_sorted_tuples,
)


def rejected(df, *columns):
    return collect_sorted_tuples(df.filter("status = 'rejected'").select(*columns))


def test_archived_posts_match_brute_force(spark, data_dir):
    expected = brute_force.parse_archived_posts(read_rows(data_dir, "post_archives"))
    actual = collect_sorted_tuples(archives.load_archived_posts(spark, data_dir))
    assert actual == sorted((*key, *post.values()) for key, post in expected.items())


def test_rejected_archive_lines_match_brute_force(spark, data_dir):
    lines = brute_force.parse_archived_lines(read_rows(data_dir, "post_archives"))
    expected = sorted((*key, line) for key, (line, post) in lines.items() if not post)
    assert (
        collect_sorted_tuples(archives.rejected_archive_lines(spark, data_dir))
        == expected
    )


def test_archive_audit_matches_brute_force(spark, data_dir):
    expected = []
    for archive in read_rows(data_dir, "post_archives"):
        members = brute_force.read_csv_members(archive["zip_bytes"])
        sizes = [len(text) for text in (members or {}).values()]
        validity_counts = Counter(
            bool(post)
            for _, post in brute_force.parse_archived_lines([archive]).values()
        )
        counts = len(sizes), sum(sizes), validity_counts[True], validity_counts[False]
        expected.append(
            (archive["archive_id"], archive["file_name"], members is not None, *counts)
        )
    assert collect_sorted_tuples(
        archives.audit_post_archives(spark, data_dir)
    ) == sorted(expected)


def test_line_numbers_are_preserved_across_blocks_of_large_member(spark):
    lines = [f'4,{line_no},d,q,u,"{"x" * 100}"' for line_no in range(1, 30_001)]
    lines[12_345] = '0,12346,d,q,u,"' + '""a' * 500_000 + '"'
    content = make_zip_archive({"big.csv": "\r\n".join(lines)})
    posts = select_valid_posts(
        unpack(create_df(spark, schemas.ARCHIVES, [(1, "big.zip", content)]))
    )
    actual = posts.agg(
        count_if(col("line_no") == col("tweet_id")), F.max(length("tweet"))
    )
    assert collect_sorted_tuples(actual) == [(30_000, 1_000_000)]


@pytest.mark.parametrize("size", [10, 17 << 20], ids=["held", "inflated again"])
def test_checksum_mismatch_in_any_member_marks_archive_unreadable(spark, size):
    members = {
        "a.csv": f"4,1,d,q,u,{'x' * size}\n",
        "b.csv": "0,2,d,q,u,y\n",
        "notes.txt": "z",
    }
    valid_zip = make_zip_archive(members)
    # Synthetic data: each copy has one member's checksum deliberately corrupted.
    checksums = (
        zlib.crc32(text.encode()).to_bytes(4, "little") for text in members.values()
    )
    contents = [
        valid_zip,
        *(valid_zip.replace(checksum, b"\0\0\0\0") for checksum in checksums),
    ]
    archives_df = create_df(
        spark,
        schemas.ARCHIVES,
        [(n, "x.zip", content) for n, content in enumerate(contents)],
    )
    actual = (
        unpack(archives_df).filter("status != 'member'").select("archive_id", "status")
    )
    unreadable = [(n, "unreadable") for n in (1, 2, 3)]
    assert collect_sorted_tuples(actual) == [
        (0, "good"),
        (0, "good"),
        (0, "readable"),
        *unreadable,
    ]


def test_loads_zip_files_from_disk_and_reports_corrupt_archives(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.zip").write_bytes(
        make_zip_archive({"test.csv": "4,1,d,q,u,café\nbad\n"})
    )
    # Synthetic data: not a valid zip archive.
    (tmp_path / "in/b.zip").write_bytes(b"PK nothing")
    run = loading.load_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    entries = run.tables["entries"]
    assert run.summary == {"good": 1, "rejected": 1, "unreadable": 1}
    assert collect_sorted_tuples(select_valid_posts(entries).select("tweet")) == [
        ("café",)
    ]
    assert rejected(entries, "member_name", "line_no", "line") == [
        ("test.csv", 2, "bad")
    ]
    assert collect_sorted_tuples(
        entries.filter("status = 'unreadable'").select("file_name")
    ) == [("b.zip",)]
    audit_run = loading.audit_archives(spark, f"{tmp_path}/in", f"{tmp_path}/audit")
    assert audit_run.summary == {"archives": 2, "readable": 1}


def test_extracted_posts_can_be_read_as_labeled_posts(spark, data_dir, tmp_path):
    expected = brute_force.parse_archived_posts(
        read_rows(data_dir, "post_archives"), "test"
    )
    run = loading.extract_posts(
        spark, table(data_dir, "post_archives"), str(tmp_path), "test"
    )
    assert collect_sorted_tuples(inputs.read_posts(spark, run.path("posts"))) == [
        (row_no, *expected[key].values())
        for row_no, key in enumerate(sorted(expected), start=1)
    ]
    with pytest.raises(ValueError, match="lacks the columns row_no"):
        inputs.read_posts(spark, run.path("entries/status=good"))
    unnumbered = add_parquet_file(
        tmp_path / "unnumbered", create_arrow_table(schemas.LABELED_POSTS, [(None, 4)])
    )
    with pytest.raises(SparkRuntimeException, match="needs a row_no"):
        inputs.read_posts(spark, unnumbered).collect()


def test_headerless_csv_is_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "b.csv").write_bytes(
        '"0","2","d","q","u","né, ""x"""\n'.encode("latin-1")
    )
    (tmp_path / "a.csv").write_bytes(b"4,9007199254740993,d,q,u,first\n,,,,,second\n")
    assert collect_sorted_tuples(
        inputs.read_posts(spark, str(tmp_path), "ISO-8859-1")
    ) == [
        (1, 4, 9007199254740993, "d", "q", "u", "first"),
        (2, None, None, None, None, None, "second"),
        (3, 0, 2, "d", "q", "u", 'né, "x"'),
    ]


def test_load_post_files_rejects_wrong_field_count(spark, tmp_path):
    text = '4,1,d,q,u,café\r\n\n0,2,d,q,u,"a ""b"""\n4,3,d,q,u,t,seventh\n4,4,d\n'
    (tmp_path / "posts.csv").write_bytes(text.encode("latin-1"))
    run = loading.load_post_files(spark, f"{tmp_path}/posts.csv", f"{tmp_path}/out")
    posts = loading.filter_valid_rows(run.tables["posts"])
    assert collect_sorted_tuples(posts.select("row_no", "tweet")) == [
        (1, "café"),
        (3, 'a "b"'),
    ]
    assert rejected(run.tables["posts"], "row_no") == [(4,), (5,)]


@pytest.mark.parametrize(
    "job, source",
    [
        (loading.load_ratings, "rating_lines"),
        (loading.load_titles, "title_lines"),
        (loading.load_readings, "weather_lines"),
        (loading.load_feed, "post_feed"),
    ],
)
def test_every_line_is_loaded_or_rejected(spark, data_dir, tmp_path, job, source):
    run = job(spark, table(data_dir, source), str(tmp_path))
    input_lines = Counter(row["line"] for row in read_rows(data_dir, source))
    rejected_lines = Counter(
        line for (line,) in rejected(next(iter(run.tables.values())), "line")
    )
    assert run.summary["good"] + run.summary["rejected"] == input_lines.total()
    assert rejected_lines.total() == run.summary["rejected"] > 0
    assert rejected_lines <= input_lines


def test_load_feed_reads_json_files(spark, tmp_path):
    lines = [
        "",
        make_post_line(id=2**53 + 1, text="cut", full_text="whole"),
        "Too many connections",
    ]
    (tmp_path / "feed.json").write_text("\n".join(lines))
    stored = loading.load_feed(
        spark, f"{tmp_path}/feed.json", f"{tmp_path}/out"
    ).tables["posts"]
    posts = loading.filter_valid_rows(stored).select("arrival_id", "tweet_id", "tweet")
    assert collect_sorted_tuples(posts) == [(2, 2**53 + 1, "whole")]


def test_lowest_rated_from_raw_files_is_written_in_order(spark, tmp_path):
    (tmp_path / "ratings").write_text(
        "1 30 1\n2\t20\t1\t99\n1 10 5\n1 10 2\nuser movie rating\n"
    )
    (tmp_path / "titles").write_bytes(
        "10|Old\n20|Amélie|x\n10|New\r\n".encode("latin-1")
    )
    run = reports.list_lowest_rated(
        spark, f"{tmp_path}/ratings", f"{tmp_path}/titles", f"{tmp_path}/out"
    )
    assert list(map(tuple, run.tables["movies"].collect())) == [
        (1, 20, "Amlie", 1.0, 1),
        (2, 30, None, 1.0, 1),
        (3, 10, "New", 3.5, 2),
    ]


def test_min_temperatures_are_written_as_tab_separated_lines(spark, tmp_path):
    lines = "A,d,TMIN,-148\nA,d,TMIN,-75\nA,d,TMAX,-200\nTMIN,d,PRCP,0\n"
    (tmp_path / "1900.csv").write_text(lines)
    run = reports.find_min_temperatures(
        spark, f"{tmp_path}/1900.csv", f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(spark.read.text(run.path("lines"))) == [("A\t5.36F",)]


def test_reads_stop_words_from_text_file(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("the\n\na\nthe\n")
    assert inputs.read_stop_words(spark, f"{tmp_path}/stop.txt") == ("a", "the")


def test_parses_only_valid_dates_in_exact_format(spark):
    expected = {
        "Mon Mar 04 13:17:42 +0000 2024": 1709558262,
        "Fri Mar 04 13:17:42 +0000 2024": 1709558262,
        "Wed Feb 29 00:00:00 +0000 2023": None,
        "Mon Mar 04 13:17:60 +0000 2024": None,
        "Mon Mar 04 13:17:42 +0000 2024\n": None,
        "mon mar 04 13:17:42 +0000 2024": None,
        "": None,
    }
    dates = create_df(spark, "date string", [(date,) for date in expected])
    parsed = dates.select("date", unix_seconds(parse_post_date(dates.date)))
    assert dict(parsed.collect()) == expected


def test_percentages_round_half_up(spark):
    cases = [
        (123, 200, "61.50%"),
        (201, 20000, "1.01%"),
        (2, 3, "66.67%"),
        (0, 0, None),
    ]
    df = create_df(spark, "part bigint, whole bigint, shown string", cases)
    actual = df.select("part", "whole", format_percentage(df.part, df.whole))
    assert collect_sorted_tuples(actual) == sorted(cases)


def test_rejects_lines_that_escape_json_envelope(spark):
    # Synthetic data: a post followed by suffixes that imitate or reopen a JSON envelope.
    post = make_post_line(id=1, text="x")
    suffixes = ["", " ", '],"closed":true} junk', '],"x":[', "]}", ',{"x":[1']
    suffixes += [f",{post}", f'],"posts":[{post}']
    lines = create_df(spark, "line string", [(post + suffix,) for suffix in suffixes])
    valid = feed.parse_live_posts(lines).filter("valid").select("line")
    assert collect_sorted_tuples(valid) == [(post,), (f"{post} ",)]


def test_malformed_csv_lines_raise_or_are_counted_as_rejected(
    spark, data_dir, tmp_path
):
    posts_path = tmp_path / "posts.csv"
    posts_path.write_text(
        '4,1,d,q,u,"one\ntwo"\n4,2,d,q,u,t,seventh\n4,3,d\n0,4,d,q,u,fine\n'
    )
    with pytest.raises(ValueError, match="is not a post of six fields"):
        inputs.read_posts(spark, str(posts_path))
    sources = str(posts_path), table(data_dir, "stop_words")
    run = training.train_hashed_model(
        spark, *sources, f"{tmp_path}/model", holdout_fraction=0
    )
    assert run.summary["rejected"] == 4 and run.read_json("model")["posts"] == [1, 0]
    loading.load_post_files(spark, str(posts_path), f"{tmp_path}/loaded")
    assert collect_sorted_tuples(
        inputs.read_posts(spark, f"{tmp_path}/loaded").select("tweet")
    ) == [("fine",)]


def test_reports_read_loaded_tables_and_globs_and_reject_wrong_schema(
    spark, data_dir, tmp_path
):
    def run_report(job, path):
        run = job(spark, path, f"{tmp_path}/report")
        return (
            collect_sorted_tuples(next(iter(run.tables.values()))),
            run.summary["rejected"],
        )

    lines_path = table(data_dir, "rating_lines")
    load_run = loading.load_ratings(spark, lines_path, f"{tmp_path}/ratings")
    spark.read.parquet(lines_path).repartition(3).write.parquet(f"{tmp_path}/parts")
    expected = run_report(reports.count_ratings, lines_path)
    assert expected[0] and expected[1] == load_run.summary["rejected"]
    for path in (
        f"{tmp_path}/ratings",
        load_run.path("ratings"),
        f"{tmp_path}/parts/part-*",
    ):
        assert run_report(reports.count_ratings, path) == expected
    with pytest.raises(ValueError, match="lacks the columns file_name, line"):
        run_report(reports.count_ratings, table(data_dir, "customer_docs"))
    (tmp_path / "junk.txt").write_text("no rating\n")
    assert run_report(reports.count_ratings, f"{tmp_path}/junk.txt") == ([], 1)

    lines_path = table(data_dir, "weather_lines")
    loading.load_readings(spark, lines_path, f"{tmp_path}/readings")
    stations, _ = run_report(reports.find_min_temperatures, f"{tmp_path}/readings")
    assert (
        stations
        and stations == run_report(reports.find_min_temperatures, lines_path)[0]
    )
