"""Tests for file ingestion and CSV import/export. All data is synthetic, and much of it is deliberately invalid."""

import csv
import json
import random

import pytest

from calltide.jobs.ingestion import ingest_folder, ingest_lines
from calltide.operators.audits import audit_deliveries
from calltide.session import settings
from calltide.sources.catalog import read_table
from calltide.sources.deliveries import parse_lines, with_line_numbers, scan_files
from calltide.sources.schemas import CALL_COLUMNS, EXPORT_NAMES
from calltide.sources.spreadsheets import (
    normalize_export_columns,
    read_calls_csv,
    write_calls_csv,
)
from calltide.sources.validation import MissingColumnsError
from tests.support import at, make_df, collect_sorted_rows

PAYLOADS_BY_REJECT_REASON = {
    None: [
        '{"CallId": 1}',
        '{"CallId": 1, "Summary": "half a pair \\ud83d", "\\udc00": '
        + "9" * 5000
        + "}",
        ' \t{"CallId": -0}\r',
        '{"CallId": 9223372036854775807, "NPS": -2147483648, "FCR": null}',
        '{"CallId": "x", "CallId": 2}',
        '{"CallId": {"a": 1, "a": 2}, "CallId": 2}',
        '{"Call\\u0049d": 3, "Extra": {"a": 1, "a": [1e999, "\\"", {"CallId": "x"}]}, "NPS": 3}',
        '{"CallId": 4, "callid": "x", "Summary": "", "DatetimeStamp": "2024-02-29T23:59:59"}',
        '{"CallId": 5, "Summary": "null", "Theme": "7", "AppTag": "\\\\"}',
    ],
    "malformed": [
        "",
        "  ",
        "null",
        "7",
        '"text"',
        '[{"CallId": 1}]',
        '{"CallId": 1',
        '{"CallId": 1, "Summary": "cut',
        '{"CallId": 1,}',
        '{"CallId": 1} trailing',
        '{"CallId": 1}{"CallId": 2}',
        '{"CallId": 1},{"CallId": 2}',
        '{"CallId": 1},{"0": 0}]',
        '{"CallId": 1}]',
        '{"CallId": 1}}',
        "{'CallId': 1}",
        "{CallId: 1}",
        '{"CallId": 01}',
        '{"CallId": +1}',
        '{"CallId": 1, "Extra": NaN}',
        '{"CallId": 1, "Summary": "a\tb"}',
        '{"CallId": 1, "Summary": "\\x"}',
        '{"CallId": 1 /* note */}',
        '\ufeff{"CallId": 1}',
    ],
    "bad_type": [
        '{"CallId": "1"}',
        '{"CallId": 1.0}',
        '{"CallId": 9223372036854775808}',
        '{"CallId": 1, "NPS": 2147483648}',
        '{"CallId": 1, "NPS": 1e1}',
        '{"CallId": 1, "NPS": true}',
        '{"CallId": 1, "NPS": [8]}',
        '{"CallId": 1, "NPS": ""}',
        '{"CallId": 1, "NPS": 8, "NPS": {"a": 1, "a": 2}}',
        '{"CallId": 1, "MemberNumber": 12345678}',
        '{"CallId": 1, "Summary": {"a": 1, "a": 2}}',
        '{"NPS": "ten"}',
        *(
            json.dumps({"CallId": 1, "DatetimeStamp": timestamp})
            for timestamp in [
                "",
                "2025-05-05",
                "2025-05-05 09:30:00",
                "2025-02-30T09:30:00",
                "2025-05-05T24:00:00",
            ]
            + [
                "2025-05-05T09:30:60",
                "2025-05-05T09:30:00Z",
                "2025-05-05T09:30:00\n",
                "0000-01-01T00:00:00",
                17,
            ]
        ),
    ],
    "no_id": [
        "{}",
        '{"CallId": null}',
        '{"callid": 1}',
        '{"CallId": 1, "CallId": null}',
    ],
}


def make_landing_lines(spark, payloads, file_name="a", landed=0):
    rows = [
        {"line_no": line_no, "payload": payload}
        for line_no, payload in enumerate(payloads, start=1)
    ]
    return make_df(
        spark,
        "landing_lines",
        [row | {"file_name": file_name, "landed_at": at(landed)} for row in rows],
    )


def test_parse_lines_assigns_first_matching_reject_reason(spark):
    expected = {
        payload: reason
        for reason, payloads in PAYLOADS_BY_REJECT_REASON.items()
        for payload in payloads
    }
    assert (
        dict(
            collect_sorted_rows(
                parse_lines(make_landing_lines(spark, expected)), "payload", "reason"
            )
        )
        == expected
    )


def test_ingest_routes_each_line_to_one_table_and_preserves_values(spark, schema):
    values = [
        7,
        "00000042",
        2**40,
        " Sales ",
        'say "é"',
        "a\r\n\t語😀\\\x00",
        9,
        -1,
        99,
        "2025-10-05T02:30:00",
    ]
    record = dict(zip(EXPORT_NAMES, values))
    lines = make_landing_lines(
        spark, [json.dumps(record), "EOF", json.dumps(record, ensure_ascii=False)]
    )
    ingest_lines(lines, f"{schema}.ok", f"{schema}.bad")

    call = (*values[:-1], at(2.5).replace(month=10))
    assert collect_sorted_rows(
        read_table(spark, "ok", schema), "line_no", *CALL_COLUMNS
    ) == [(1, *call), (3, *call)]
    assert collect_sorted_rows(read_table(spark, "bad", schema)) == [
        ("a", 2, "EOF", at(), "malformed")
    ]


def test_audit_attributes_duplicate_call_to_later_file(spark):
    earlier = make_landing_lines(
        spark, ['{"CallId": 1}', '{"CallId": 2, "NPS": "x", "Lost": 1}'], "z", landed=0
    )
    later = make_landing_lines(
        spark,
        ['{"CallId": 1, "b": null, "B": 1}', '{"CallId": 2}', '{"CallId": 2}', ""],
        "a",
        landed=4,
    )
    assert collect_sorted_rows(audit_deliveries(parse_lines(earlier.union(later)))) == [
        ("a", 4, 3, 1, 0, 0, 2, ["B", "b"]),
        ("z", 2, 1, 0, 1, 0, 0, []),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "big one.jsonl": [f"line {n}" * (n % 4) for n in range(1, 400)],
        "small.jsonl": ["", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        numbered = with_line_numbers(scan_files(spark.read, str(tmp_path)))
    assert collect_sorted_rows(numbered, "file_name", "line_no", "payload") == [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def test_ingest_folder_reports_row_counts_and_records_source_lines(
    spark, schema, tmp_path
):
    (tmp_path / "monday+1.jsonl").write_bytes(b'{"CallId": 1}\r\n\r\n{"CallId": 2}')
    reports = ingest_folder(spark, str(tmp_path), f"{schema}.ok", f"{schema}.bad")
    assert [report.n_rows for report in reports] == [2, 1]
    accepted = collect_sorted_rows(
        read_table(spark, "ok", schema), "file_name", "line_no", "call_id"
    )
    assert accepted == [("monday+1.jsonl", 1, 1), ("monday+1.jsonl", 3, 2)]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    fragments = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "a",
        "é😀",
        "#",
        "'",
    ]
    fragments += ["null", "\\N", "\ufeff", "\x00", "\u2028"]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(3000)
    ]
    texts = [None, "", "x" * 300_000, *fragments, *random_texts]
    rows = [
        {
            "call_id": i,
            "member_number": "00012345",
            "theme": t,
            "summary": t,
            "datetime_stamp": at(microseconds=i),
        }
        for i, t in enumerate(texts)
    ]
    write_calls_csv(make_df(spark, "calls", rows), str(tmp_path / "export"))

    expected = [
        tuple(None if value == "" else value for value in row.values()) for row in rows
    ]
    assert (
        collect_sorted_rows(read_calls_csv(spark, str(tmp_path / "export")), *rows[0])
        == expected
    )


def write_csv(path, header, *rows):
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([header, *rows])


def test_read_csv_accepts_any_column_order(spark, tmp_path):
    cells = [
        "1",
        "007",
        "2",
        "Sales",
        "Quote",
        "two\r\nlines\n",
        "1",
        "9",
        "",
        "2025-05-05 09:30:00",
    ]
    write_csv(
        tmp_path / "calls.csv",
        ["Notes", *reversed(EXPORT_NAMES)],
        ["none", *reversed(cells)],
    )
    imported = read_calls_csv(spark, str(tmp_path))
    assert collect_sorted_rows(imported) == [
        (1, "007", 2, "Sales", "Quote", "two\r\nlines\n", 1, 9, None, at(9.5))
    ]


def test_read_csv_raises_on_missing_required_column(spark, tmp_path):
    write_csv(
        tmp_path / "calls.csv", [name for name in EXPORT_NAMES if name != "Summary"]
    )
    with pytest.raises(MissingColumnsError, match="Summary"):
        read_calls_csv(spark, str(tmp_path))


def test_normalize_renames_export_columns_and_generates_missing_ids(spark):
    calls = normalize_export_columns(
        spark.range(3).selectExpr("'Quote' AS AppTag", "9 AS NPS", "'x' AS Notes")
    )
    assert (
        calls.columns == ["call_id", "app_tag", "nps", "Notes"]
        and calls.distinct().count() == 3
    )
