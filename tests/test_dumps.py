"""These tests use synthetic records, many of which are intentionally corrupt."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from reelworks.plans.dumps import load_text_dump, write_text_dump
from reelworks.sources.export import Export
from reelworks.sources.schemas import EXPORTED_TABLES
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, rows
from tests.samples import cast, server, make_award_wins

EDGE_CASE_STRINGS = [
    "",
    " ",
    None,
    "a\tb",
    "line\nbreak\r\n",
    "\"quoted\", 'x'",
    "\\",
    "\\\\n\\t",
    "NULL",
    "é ",
    "#",
    "end\\",
]


def assert_same_tables(spark, export_dir: str, output: str) -> None:
    tables = Warehouse(spark, export_dir, output)
    for name in EXPORTED_TABLES:
        expected = set(map(repr, tables.export.read(name).collect()))
        assert sorted(map(repr, tables[f"dump_{name}"].collect())) == sorted(expected)


def write_dump(tmp_path: Path, **files: bytes) -> str:
    (dump_dir := tmp_path / "dump").mkdir()
    for name in EXPORTED_TABLES:
        (dump_dir / name).write_bytes(files.get(name, b""))
    return str(dump_dir)


def test_generated_export_round_trips_and_loads_into_live_tables(
    spark, data, tmp_path, output
):
    expected = write_text_dump(spark, data, str(tmp_path / "dump"))
    loaded = load_text_dump(spark, str(tmp_path / "dump"), output, go_live=True)
    assert_same_rows(
        loaded.drop("n_malformed", "n_unreadable").collect(), expected.collect()
    )
    assert_same_tables(spark, data, output)
    assert rows(Warehouse(spark, str(tmp_path), output)["film_cast"]) == rows(
        Export(spark, data).table("film_cast")
    )


@pytest.mark.parametrize(
    ("layout", "charset", "further"),
    [
        ("escaped", "UTF-8", ["\ufeffmark", "\\N", "\0\u2028\x85", "\U0001f3ac"]),
        ("escaped", "latin-1", ["ÿ\x85\xa0"]),
        ("quoted", "ISO-8859-1", ["ÿ\xa0"]),
    ],
)
def test_round_trip_preserves_edge_case_values(
    spark, export, tmp_path, output, layout, charset, further
):
    texts = further + EDGE_CASE_STRINGS
    names = [text for text in texts if text is not None]
    export.add(
        "countries",
        {
            "country": texts[0],
            "lon": 5e-324,
            "lat": -1.7976931348623157e308,
            "servers": [server()],
        },
    )
    export.add(
        "films",
        {
            "genres": names,
            "actors": [*cast(*names), {"actor_id": "7"}],
            "wins": make_award_wins(*texts),
        },
    )
    export.add(
        "reviews",
        *(
            {"user_id": repr(text), "description": text, "upvotes": -(2**31)}
            for text in texts
        ),
    )
    export.add(
        "payments", *[{"paid_on": date(1600, 2, 29), "amount": Decimal("-0.05")}] * 2
    )
    export.add(
        "viewings",
        {
            "view_ts": datetime(2024, 3, 10, 2, 30),
            "view_end": datetime(9999, 12, 31, 23, 59, 59),
        },
    )
    write_text_dump(spark, export.path, str(tmp_path / "dump"), layout, charset)
    load_text_dump(spark, str(tmp_path / "dump"), output, layout, charset)
    assert_same_tables(spark, export.path, output)
    assert "é".encode(charset) in b"".join(
        file.read_bytes() for file in tmp_path.glob("dump/reviews/part*")
    )


def test_bad_records_are_quarantined_without_affecting_valid_records(
    spark, tmp_path, output
):
    def make_file_record(size: str, languages: str = '["a"]') -> bytes:
        return "\t".join(
            ["x", "f", size, "box", *["\\N"] * 5, languages, "[]", "[]"]
        ).encode()

    rejected = [
        ("malformed", None, b""),
        ("malformed", None, make_file_record("1") + b"\textra"),
        ("malformed", None, b'cut "short\\'),
        ("unreadable", None, b"\xff" + make_file_record("1")),
        *(
            ("unreadable", "size_mb", make_file_record(size))
            for size in ("", "NaN", "2147483648", "1,5")
        ),
        *(
            ("unreadable", "audio_languages", make_file_record("1", text))
            for text in ('["a"', '"a"', "[null]", '[["a"]]')
        ),
    ]
    dump_dir = write_dump(
        tmp_path,
        film_files=b"\n".join(
            [
                make_file_record("1.5"),
                *(line for *_, line in rejected),
                make_file_record("-2.5"),
                make_file_record("2.4999e0"),
            ]
        ),
        payments=b"u\t0000-00-00\t5\tc\tp\tr\r\nu\t2024-02-30\tfive\tc\tp\tr\r\n"
        b"u\t1970-01-11\t12.505\t\\N\tp\xc3\xa9\t",
        countries=b'c\t1\t2\tl\t[]\t[{"server_id":"s","max_capacity":"many"}]',
    )
    for _ in range(2):
        report = {
            row[:2]: row[2:]
            for row in load_text_dump(spark, dump_dir, output).collect()
        }
    assert len(report) == sum(map(len, EXPORTED_TABLES.values())) and report[
        "films", "title"
    ] == (0, 0, 0, 0, 0)
    assert report["film_files", "size_mb"] == (3, 3, 9, 0, 2 - 3 + 2) and report[
        "countries", "lon"
    ] == (0, 0, 1, 0, 0)
    totals = [report["payments", column][3:] for column in EXPORTED_TABLES["payments"]]
    assert totals == [(0, 1), (0, 10), (0, 12.51), (1, 0), (0, 3), (0, 0)]

    quarantine = Warehouse(spark, dump_dir, output)["dump_quarantine"]
    actual = {
        tuple(row[1:])
        for row in quarantine.filter("table_name = 'film_files'").collect()
    }
    assert actual == {
        (reason, columns, line.decode(errors="replace"))
        for reason, columns, line in rejected
    }
    assert rows(quarantine.filter("table_name = 'payments'"), "bad_columns") == [
        ("paid_on",),
        ("paid_on,amount",),
    ]


def test_quoted_layout_loads_multiline_records_and_quarantines_incomplete_records(
    spark, tmp_path, output
):
    dump_dir = write_dump(
        tmp_path,
        reviews='f,a,7,"Così,\n""così""",1.5,0\nf,b,7\nf,c,n/a,x,1,0\n'.encode(
            "latin-1"
        ),
    )
    load_text_dump(spark, dump_dir, output, "quoted", "ISO-8859-1")
    tables = Warehouse(spark, dump_dir, output)
    assert rows(tables["dump_reviews"]) == [("f", "a", 7.0, 'Così,\n"così"', 2, 0)]
    rejected = rows(tables["dump_quarantine"], "reason", "raw_text")
    assert rejected == [("malformed", "f,b,7"), ("unreadable", "f,c,n/a,x,1,0")]
