"""Synthetic edge-case rows for every table, including deliberately malformed records."""

import io
import json
import zipfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    None,
    "",
    " \t\N{NO-BREAK SPACE}",
    "the @ann",
    "<SCRIPT type=x>if (a<b) {}</Script> love <3 <b unclosed",
    "<!-- a > b\n--> &amp;lt; &lt;b&gt; &AMP; good&nbsp;day",
    "“GONNA”‘wanna’ gonnagonna can-not cannot, «gimme»",
    "a@www.b www.a@b @ # ##x http:// awww.so/“quoted” .@ann",
    "bad\x1fsad\x85mad\N{LINE SEPARATOR}glad\N{ZERO WIDTH SPACE}lad\r\nend",
    'she said "no, \\ never", $1 \\N',
    "𝒜𝒷 ＡＢ 😀 cafe\N{COMBINING ACUTE ACCENT} café ½² snake_case",
    "love happy " * 3000 + "lastword",
]

_DATE = "Mon Mar 04 13:17:42 +0000 2024"
_FIRST_ID = 10**15


def make_zip_archive(members, compression=zipfile.ZIP_DEFLATED):
    """Return zip archive bytes from a mapping of file names to text, encoded as Latin-1."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def make_post_line(**fields):
    """Return a JSON feed line for an English post. Fields set to ``...`` are omitted."""
    post = {"created_at": _DATE, "lang": "en", "user": {"screen_name": "ann"}} | fields
    return json.dumps({name: value for name, value in post.items() if value is not ...})


def make_relay_line(post_id, text, date=_DATE):
    return "\t".join([str(post_id), date, "topic", "ann", text])


def make_arrival_rows(lines, first_id=_FIRST_ID):
    """Return an (arrival ID, timestamp, line) tuple for each line."""
    arrived_at = datetime(2024, 3, 6, 0, 0, 59, 999999, timezone.utc)
    return [(first_id + i, arrived_at, line) for i, line in enumerate(lines)]


def _make_post_rows(labels):
    cases = [(label, text) for text in TEXTS for label in labels]
    return [
        (
            _FIRST_ID + i,
            label,
            i % 5 or None,
            None,
            None,
            ["odd", "Odd", None][i % 3],
            text,
        )
        for i, (label, text) in enumerate(cases[1:])
    ]


def _make_archive_rows():
    lines = (
        '"4","1","d","q","u","café, ""quoted"" \\"\r\n\n0,0007,,"",u, padded \r\r\n'
        '4,9223372036854775808,d,q,u,too big\n3,1,d,q,u,label\n4,1,d,q,u,a"b\n4,1,d,q,u,"open\n'
        "4,1,d\n4,1,d,q,u,t,extra\n \n2,5,d,q,u,next\x85line"
    )
    valid_zip = make_zip_archive(
        {"training.1.csv": lines, "test.csv": lines, "test2.csv": "", "a.txt": lines}
    )
    uncompressed_zip = make_zip_archive(
        {"training.1.csv": lines, "test.csv": "4,1,d,q,u,MARK"}, zipfile.ZIP_STORED
    )
    contents = [
        valid_zip,
        valid_zip,
        valid_zip[:-9],
        b"",
        uncompressed_zip.replace(b"MARK", b"MASK"),
        make_zip_archive({}),
    ]
    return [(_FIRST_ID + i, "odd.zip", content) for i, content in enumerate(contents)]


def _make_feed_rows():
    base_id = 9 * 10**18
    tags = [{"text": "Sun"}, {"text": "SUN"}, {"text": ""}, {"text": None}, {}, None]
    accented = "éVACCINE_ Œuvre — naïve… Łódź"
    valid_line = make_post_line(id=base_id, text="vaccine")
    return make_arrival_rows(
        [
            *(
                make_post_line(id=base_id + 100 + i, text=f"#Vaccine, {t}")
                for i, t in enumerate(TEXTS)
            ),
            make_post_line(id=base_id + 1, text="vaccine first", hashtags=tags),
            make_post_line(id=base_id + 1, text="edited away", hashtags=tags),
            make_post_line(id=base_id + 2, text="covid19 vaccines", lon=-130, lat=50.0),
            make_post_line(id=base_id + 3, text="x", lon=100.001, lat=0),
            make_post_line(
                id=base_id + 4, text="vaccine", full_text="", user={}, created_at=None
            ),
            make_post_line(id=base_id + 5, full_text=accented, hashtags=tags, user={}),
            make_post_line(
                id=base_id + 6,
                text="covid",
                user={"screen_name": "a\tb"},
                created_at="x\ny",
            ),
            make_post_line(id=base_id + 7, text="vaccine", user=None),
            make_post_line(id=base_id + 8, text="vaccine", lang="EN"),
            make_post_line(text="covid without an id"),
            f" {valid_line} ",
            valid_line[:-1],
            valid_line + valid_line,
            f"{valid_line},{valid_line}",
            f"{valid_line} trailing",
            f"[{valid_line}]",
            valid_line.replace('"', "'"),
            "null",
            "7",
            "",
        ]
    )


def _make_relay_rows():
    return make_arrival_rows(
        [
            *(
                make_relay_line(f"t{i}", f"covid {text}")
                for i, text in enumerate(TEXTS)
            ),
            make_relay_line(7, "vaccine love"),
            make_relay_line(7, "covid hate", "Tue Mar 05 01:00:00 +0000 2024"),
            make_relay_line(
                "07", " covid\tand vaccine ", "Sun Feb 29 23:59:59 +0000 2024"
            ),
            make_relay_line(8, "covid", "Fri Feb 30 10:00:00 +0000 2024"),
            make_relay_line(9, "covid", "Mon Mar 04 13:17:42 +0100 2024"),
            make_relay_line("#10", "covid", "Mon Mar 4 24:00:00 +0000 2024"),
            make_relay_line("", "no id"),
            "11\t\t\t\t",
            "12\tthree\tfields",
            "_id\tdate\tquery\tuser\ttweet",
            "",
        ]
    )


def _make_edge_case_rows():
    ratings = [
        "9223372036854775807 4294967296 -1.50 x y",
        "\N{NO-BREAK SPACE}007\x1f8\N{EM SPACE}4.0\x85",
        "9223372036854775808 1 3",
        "1 1 NaN",
        "1 1 3.",
        "1 1 3,5",
        "-1 1 3",
        "١ 1 3",
        "1 1",
        "",
    ]
    titles = [
        "8|first",
        ' 8 | Café "x" ',
        "é9|",
        "9",
        "x|y",
        "9223372036854775808|big",
        "",
    ]
    readings = [
        "S,d,GTMIN, -148 ",
        "S,d,tmin,-999",
        " S,,TMIN,1.5,x",
        ",d,TMIN,1",
        "T,d,TMIN,1e3",
    ]
    addresses = [
        "S",
        "s",
        " S",
        "x\nS",
        "Ś",
        "",
        None,
        "Sun",
        "Harnel Wharf 7",
        "Orvane Close 260",
    ]
    names = ["𝒜", "Ｚ", "", None, "Minnie"]
    writes = [
        (1, 1, "new", "first", None),
        (2, 2, "new", None, "Second"),
        (3, 2, "innocent", "x", "y"),
        (4, 2, None, "same", "Harnel Wharf 7"),
        (5, 3, None, "same", "Harnel Wharf 7"),
        (6, 3, "", None, None),
        (7, 4, "odd0", None, None),
    ]
    return {
        "labeled_posts": _make_post_rows([0, 4, 4, 2, None]),
        "test_posts": _make_post_rows([0, 2, None]),
        "post_archives": _make_archive_rows(),
        "post_feed": _make_feed_rows(),
        "relay_lines": _make_relay_rows(),
        "stop_words": [],
        "rating_lines": [("odd", line) for line in ratings * 2],
        "title_lines": list(enumerate(titles, start=_FIRST_ID)),
        "weather_lines": [("odd", line) for line in readings],
        "book_lines": [("odd", line) for line in [*TEXTS[1:], "a A a café caf é"]],
        "customer_docs": [
            (f"odd{i}", names[i % 5], address)
            for i, address in enumerate(addresses * 2)
        ]
        + [("renamed", "Minnie", "Street")],
        "customer_inbox": [
            (_FIRST_ID + write_no, _FIRST_ID + batch_id, *fields)
            for write_no, batch_id, *fields in writes * 2
        ],
    }


def write_with_edge_case_rows(source_dir, target_dir):
    """Copy the tables from `source_dir` to `target_dir`, prepending the edge-case rows."""
    for name, rows in _make_edge_case_rows().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [dict(zip(table.column_names, row)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, table]), target_dir / f"{name}.parquet"
        )
