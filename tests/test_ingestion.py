"""Tests for extract file ingestion. All files, including the corrupt ones, are synthetic test data."""

import csv
import io
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from fieldclock.plans import cleaning_sql, ingestion
from fieldclock.plans.cleaning import clean_logged_time
from fieldclock.sources import schemas
from fieldclock.sources.extracts import read_extracts
from fieldclock.sources.file_formats import parse_csv_records
from fieldclock.sources.tables import read_output, read_raw_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_delivery,
    run_sql,
    get_test_data_dir,
    write_tables,
)
from tests.workbooks import RawCell, build_workbook

LOG_SHEET = "time and latlong"


def files(tmp_path, file_type: str, *contents: bytes) -> str:
    deliveries = [
        make_delivery(file_id, file_type, content)
        for file_id, content in enumerate(contents, start=1)
    ]
    return write_tables(tmp_path / "in", extract_files=deliveries)


def to_sheet_rows(
    rows: list[dict], columns: list[str], epoch: datetime = datetime(1899, 12, 30)
) -> list[list]:
    def to_cell(value):
        return (
            (value - epoch) / timedelta(days=1)
            if isinstance(value, datetime)
            else value
        )

    return [
        [name.replace("_", "").upper() for name in columns],
        *([to_cell(row[c]) for c in columns] for row in rows),
    ]


@pytest.fixture(scope="module")
def portable(tmp_path_factory) -> str:
    """Write the supplied data without empty strings or fractional seconds, which the file formats can't preserve."""

    def load_normalized_rows(sql: str) -> list[dict]:
        rows = run_sql(sql, get_test_data_dir("sf0.001")).to_pylist()
        truncated = [
            {
                k: v.replace(microsecond=0) if isinstance(v, datetime) else v
                for k, v in r.items()
            }
            for r in rows
        ]
        return [
            {name: None if value == "" else value for name, value in row.items()}
            for row in truncated
        ]

    time_log = load_normalized_rows("FROM time_log WHERE job_id IS NOT NULL")
    return write_tables(
        tmp_path_factory.mktemp("portable"),
        jobs=load_normalized_rows("FROM jobs"),
        time_log=time_log,
    )


def test_workbook_round_trip_matches_raw_and_cleaned_tables(spark, portable, tmp_path):
    jobs, log = (
        run_sql(f"FROM {name}", portable).to_pylist() for name in ("jobs", "time_log")
    )
    job_columns = schemas.JOBS.names
    log_columns = schemas.TIME_SHEET.names
    epoch_1904 = datetime(1904, 1, 1)
    first_workbook = build_workbook(
        {
            "export": to_sheet_rows(jobs[::2], job_columns),
            LOG_SHEET: to_sheet_rows(log[::2], log_columns),
        }
    )
    sheets = {
        "jobs": to_sheet_rows(jobs[1::2], job_columns[::-1], epoch_1904),
        "totals": [["jobID"], [1]],
        LOG_SHEET: to_sheet_rows(log[1::2], log_columns[::-1], epoch_1904),
    }
    source = files(
        tmp_path,
        "xlsx",
        first_workbook,
        build_workbook(sheets, shared_strings=False, date1904=True),
    )

    jobs_df = ingestion.ingest_job_workbooks(spark, source).drop("file_id", "row_no")
    assert_same_rows(jobs_df, read_raw_table(spark, portable, "jobs"))
    time_log_df = ingestion.ingest_time_log_sheets(spark, source).drop(
        "file_id", "row_no"
    )
    assert_same_rows(
        time_log_df, read_raw_table(spark, portable, "time_log").drop("received_at")
    )
    expected = run_sql(cleaning_sql.CLEAN_RECORDED_TIME, portable)
    assert_same_rows(ingestion.clean_jobs_from_workbooks(spark, source), expected)


def test_csv_round_trip_from_plain_directory(spark, portable, tmp_path):
    jobs = run_sql("FROM jobs", portable).to_pylist()
    for part, (encoding, line_ending) in enumerate(
        [("utf-8", "\n"), ("utf-8-sig", "\r\n")]
    ):
        with open(
            tmp_path / f"part {part}.CSV", "w", encoding=encoding, newline=""
        ) as file:
            writer = csv.DictWriter(
                file,
                sorted(schemas.JOBS.names, reverse=bool(part)),
                lineterminator=line_ending,
            )
            writer.writeheader()
            writer.writerows(jobs[part::2])
    loaded_df = ingestion.ingest_job_csv(spark, str(tmp_path))
    assert_same_rows(loaded_df.drop("file_id"), read_raw_table(spark, portable, "jobs"))
    assert loaded_df.select("file_id").distinct().count() == 2


def test_jobs_run_on_csv_exports(spark, portable, tmp_path):
    for name in ("jobs", "time_log"):
        table = run_sql(f"SELECT *, 'x' AS extra FROM {name}", portable)
        with open(
            tmp_path / f"{name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            header = [column.title().replace("_", "") for column in table.column_names]
            csv.writer(file).writerows(
                [header, *(row.values() for row in table.to_pylist())]
            )
        assert_same_rows(
            read_raw_table(spark, str(tmp_path), name),
            read_raw_table(spark, portable, name),
        )
    assert_same_rows(
        clean_logged_time(spark, str(tmp_path)),
        run_sql(cleaning_sql.CLEAN_LOGGED_TIME, portable),
    )


def test_invalid_value_in_csv_export_raises(spark, tmp_path):
    (tmp_path / "jobs.csv").write_text("jobID,workTime\n1,2 hrs\n")
    with pytest.raises(
        PySparkException, match="work_time is not a valid double: 2 hrs"
    ):
        read_raw_table(spark, str(tmp_path), "jobs").collect()


def test_import_extracts_writes_readable_tables(spark, tmp_path):
    workbook = build_workbook(
        {
            "a": [["jobID", "status"], [1, "open"], [2, "open"]],
            LOG_SHEET: [["jobID"], [1], [1], ["x"]],
        }
    )
    deliveries = [
        make_delivery(1, "xlsx", workbook),
        make_delivery(2, "csv", b"jobID,status\n1,complete\n,\n", 5),
    ]
    report_df = ingestion.import_extracts(
        spark, write_tables(tmp_path / "in", extract_files=deliveries), str(tmp_path)
    )
    assert sorted(report_df.collect()) == [("jobs", 2, 1), ("time_log", 2, 1)]
    jobs_df = read_raw_table(spark, f"{tmp_path}/tables", "jobs")
    assert dict(jobs_df.select("job_id", "status").collect()) == {
        1: "complete",
        2: "open",
    }


def test_csv_records_are_loaded_or_quarantined(spark, tmp_path):
    long_note = "x" * 200_000
    valid_records = [
        '1,1.5,,"a,""b""\r\nc\\",z',
        "1,-2,2025-03-09 02:30:00, padded ,",
        f"9223372036854775807,,,{long_note},",
    ]
    invalid_records = {
        "jobID,work_time,CreatedDate,notes,extra": "job_id",
        "2,2 hrs,,,": "work_time",
        '3,"12,5",,,': "work_time",
        "4,1e3,,,": "work_time",
        "5,NaN,,,": "work_time",
        '6,"1\n",,,': "work_time",
        "7,,2025-02-30 10:00:00,,": "created_date",
        "8,,2025-02-03,,": "created_date",
        "9.5,,,,": "job_id",
        "9223372036854775808,,,,": "job_id",
        ",1,,,": "job_id is missing",
        "10,1": "2 fields",
        "11,1,,,,": "6 fields",
    }
    content = "\n".join(
        [
            "jobID,work_time,CreatedDate,notes,extra",
            *valid_records,
            "",
            *invalid_records,
        ]
    ).encode()
    loaded_df = ingestion.ingest_job_csv(
        spark, files(tmp_path, "csv", content), str(tmp_path / "out")
    )
    assert set(
        loaded_df.select(
            "job_id", "work_time", "created_date", "notes", "status"
        ).collect()
    ) == {
        (1, 1.5, None, 'a,"b"\r\nc\\', None),
        (1, -2.0, datetime(2025, 3, 9, 2, 30), " padded ", None),
        (2**63 - 1, None, None, long_note, None),
    }
    rejected = (
        read_output(spark, str(tmp_path / "out"), "jobs_quarantine")
        .orderBy("row_no")
        .collect()
    )
    assert all(
        row.reason.startswith(prefix)
        for row, prefix in zip(rejected, invalid_records.values(), strict=True)
    )


def test_workbook_cell_types_are_strictly_validated(spark, tmp_path):
    rich_text_cell = RawCell(
        't="inlineStr"><is><r><t>NBU </t></r><r><t>7</t></r><rPh><t>reading</t></rPh></is>'
    )
    padding = [None] * 26
    rows = [
        ["extra", *padding, "jobID", "workTime", "createdDate", "wellSite"],
        [
            None,
            *padding,
            RawCell("><v>4.34E9</v>"),
            "1.5",
            45725.5 + 0.6 / 86400,
            rich_text_cell,
        ],
        [],
        [
            None,
            *padding,
            2**62 + 1,
            RawCell('t="e"><v>#N/A</v>'),
            "2025-03-09 02:30:00",
            "",
        ],
        ["only a remark", *padding, ""],
        [
            None,
            *padding,
            "3",
            RawCell("><f>1+1</f><v>2</v>"),
            59,
            RawCell('t="str"><f>A1</f><v> x </v>'),
        ],
        [None, *padding, 4.5],
        [None, *padding, 5, RawCell('t="b"><v>1</v>')],
        [None, *padding, 6, None, 1e12],
        [None, *padding, 7, None, None, 12],
        [None, *padding, None, 1.0],
    ]
    loaded_df = ingestion.ingest_job_workbooks(
        spark, files(tmp_path, "xlsx", build_workbook({"a": rows})), str(tmp_path)
    )
    assert sorted(
        loaded_df.select(
            "row_no", "job_id", "work_time", "created_date", "well_site"
        ).collect()
    ) == [
        (2, 4_340_000_000, 1.5, datetime(2025, 3, 9, 12, 0, 1), "NBU 7"),
        (4, 2**62 + 1, None, datetime(2025, 3, 9, 2, 30), None),
        (6, 3, 2.0, datetime(1900, 2, 28), " x "),
    ]
    assert index_by_key(
        read_output(spark, str(tmp_path), "jobs_quarantine"), "row_no"
    ).keys() == {7, 8, 9, 10, 11}


def test_audit_validates_each_file_independently(spark, tmp_path):
    valid_workbook = build_workbook(
        {"a": [["jobID"], [1], [1], [2], ["x"]], LOG_SHEET: []}
    )
    cases = [
        ("xlsx", valid_workbook, ("read", 3, 1, 2, True)),
        (
            "xlsx",
            build_workbook({"a": [["jobID"]], LOG_SHEET.title(): []}),
            ("read", 0, 0, 0, False),
        ),
        (
            "xlsx",
            build_workbook({"a": [[], ["jobID"], [1]], LOG_SHEET: []}),
            ("no_job_id", 0, 0, 0, True),
        ),
        (
            "xlsx",
            build_workbook({"a": [["jobID"], [1], [RawCell("><v>")]], LOG_SHEET: []}),
            ("unreadable", 0, 0, 0, False),
        ),
        ("xlsx", valid_workbook[:-30], ("unreadable", 0, 0, 0, False)),
        (
            "xlsx",
            valid_workbook[:70] + bytes(20) + valid_workbook[90:],
            ("unreadable", 0, 0, 0, False),
        ),
        ("xlsx", b"jobID\n1", ("unreadable", 0, 0, 0, False)),
        ("xlsx", None, ("unreadable", 0, 0, 0, False)),
        ("csv", b"job_id\n1\n\n1\nx", ("read", 2, 1, 1, False)),
        ("csv", b"id\n1", ("no_job_id", 0, 0, 0, False)),
        ("csv", b"", ("unreadable", 0, 0, 0, False)),
        ("csv", "jobID\n1".encode("utf-16"), ("unreadable", 0, 0, 0, False)),
        ("csv", b"jobID\n1\n\xff", ("unreadable", 0, 0, 0, False)),
        ("XLSX", valid_workbook, ("unknown_type", 0, 0, 0, False)),
        (None, b"jobID\n1", ("unknown_type", 0, 0, 0, False)),
    ]
    source = write_tables(
        tmp_path / "in",
        extract_files=[make_delivery(i, *case[:2]) for i, case in enumerate(cases)],
    )
    audit = sorted(
        ingestion.audit_extract_files(spark, source, str(tmp_path)).collect()
    )
    assert [row[1:] for row in audit] == [expected for _, _, expected in cases]
    quarantined_files = index_by_key(
        read_output(spark, str(tmp_path), "quarantine").filter("row_no IS NULL"),
        "file_id",
    )
    assert quarantined_files.keys() == {
        row.file_id for row in audit if row.outcome != "read"
    }
    assert "Unknown file type 'XLSX'" in quarantined_files[len(cases) - 2].reason


def test_directory_ingestion_includes_hidden_nested_and_empty_files(spark, tmp_path):
    input_dir = tmp_path / "_in box"
    (input_dir / "_late").mkdir(parents=True)
    for n_jobs, name in enumerate(
        ["b.csv", "a.csv", "_c.csv", ".d.csv", "_late/e f.csv", "_x=1.csv"]
    ):
        (input_dir / name).write_text("jobID\n" * bool(n_jobs) + "7\n" * n_jobs)
    audit_df = ingestion.audit_extract_files(spark, str(input_dir)).select(
        "n_good", "outcome"
    )
    assert sorted(audit_df.collect()) == [
        (0, "unreadable"),
        *((n, "read") for n in range(1, 6)),
    ]
    assert (
        ingestion.ingest_job_csv(spark, str(input_dir), str(tmp_path / "out")).count()
        == 15
    )
    assert index_by_key(
        read_output(spark, str(tmp_path / "out"), "jobs_quarantine"), "file_name"
    ).keys() == {"b.csv"}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text('a,é"\r\n \\', max_size=3), max_size=3), min_size=1),
    st.sampled_from(["\n", "\r\n"]),
)
def test_columnar_csv_parsing_preserves_order_of_ragged_records(records, line_ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(records)
    assert parse_csv_records(buffer.getvalue().encode()).to_pylist() == (
        list(filter(None, records)) or [[]]
    )


def test_workbooks_are_loaded_with_all_their_columns(spark, tmp_path):
    def make_styled_cell(style: int, value: float) -> RawCell:
        return RawCell(f's="{style}"><v>{value}</v>')

    header = ["rig.no", "hours", "seen", "mixed", None, "hours", "HOURS", "blank"]
    first_sheet = [
        header,
        [
            12.0,
            1,
            make_styled_cell(1, 45725.5),
            make_styled_cell(2, 45725.1),
            "unnamed",
            make_styled_cell(3, 3),
            "x",
        ],
        [],
        [2**62 + 1],
    ]
    second_sheet = [
        ["seen", "hours", "mixed", "rig.no"],
        ["2025-03-09 02:30:00", "2.5", 7.0, "3.0"],
        [make_styled_cell(2, 1)],
    ]
    workbooks = (
        build_workbook({"a": first_sheet, "b": [["other"], [1]]}),
        build_workbook({"a": second_sheet}, date1904=True),
        b"broken",
    )
    source = files(tmp_path, "xlsx", *workbooks)
    output_dir = str(tmp_path / "out")
    cells = ingestion.ingest_workbooks_inferred(spark, source, output_dir).collect()
    assert sorted(
        tuple(value for value in cell if value is not None) for cell in cells
    ) == [
        (1, 2, "HOURS", "string", "x"),
        (1, 2, "hours", "double", 1),
        (1, 2, "hours.1", "bigint", 3),
        (1, 2, "mixed", "string", "2025-03-09 02:24:00"),
        (1, 2, "rig.no", "bigint", 12),
        (1, 2, "seen", "timestamp", datetime(2025, 3, 9, 12)),
        (1, 4, "rig.no", "bigint", 2**62 + 1),
        (2, 2, "hours", "double", 2.5),
        (2, 2, "mixed", "string", "7.0"),
        (2, 2, "rig.no", "bigint", 3),
        (2, 2, "seen", "timestamp", datetime(2025, 3, 9, 2, 30)),
        (2, 3, "seen", "timestamp", datetime(1904, 1, 2)),
    ]
    expected_columns = [
        "HOURS",
        "blank",
        "hours~",
        "hours.1",
        "mixed",
        "rig.no",
        "seen",
    ]
    assert read_output(spark, output_dir, "records").columns[2:] == expected_columns
    assert [
        row.file_id for row in read_output(spark, output_dir, "quarantine").collect()
    ] == [3]
    assert [
        cell[:5]
        for cell in ingestion.ingest_workbooks_inferred(
            spark, source, sheet_name="b"
        ).collect()
    ] == [(1, 2, "other", "bigint", 1)]


def test_read_extracts_rejects_unknown_file_type(spark, empty):
    with pytest.raises(ValueError, match="Unknown file type 'ods'"):
        read_extracts(spark, empty, "ods")


def test_jobs_are_deduplicated_to_latest_record_before_filtering(spark, tmp_path):
    header = "jobID status workTime equipmentName businessEquipmentID volume quantity amount businessRegionID".split()

    def make_workbook(*jobs: tuple) -> bytes:
        rows = [[*job, "Slickline", 226, 1, 10, 5, "UTE", 45725, "A 1"] for job in jobs]
        log = [
            ["jobID", "timeType", "startTime", "endTime"],
            *([n, "Work", 45725, 45725.125] for n in (1, 2, 3)),
        ]
        return build_workbook(
            {"jobs": [[*header, "createdDate", "wellSite"], *rows], LOG_SHEET: log}
        )

    deliveries = [
        make_delivery(
            1,
            "xlsx",
            make_workbook(
                (1, "complete", 9),
                (2, "complete", 9),
                (2, "complete", 2),
                (3, "open", 1),
            ),
            60,
        ),
        make_delivery(2, "xlsx", make_workbook((1, "complete", 1)), 60),
        make_delivery(
            3, "xlsx", make_workbook((2, "complete", 8), (3, "complete", 8)), 0
        ),
    ]
    cleaned_df = ingestion.clean_jobs_from_workbooks(
        spark, write_tables(tmp_path, extract_files=deliveries)
    )
    assert sorted(cleaned_df.select("job_id", "work_time", "total_time").collect()) == [
        (1, 1.0, 540),
        (2, 2.0, 540),
    ]


def test_csv_schema_inference(spark, tmp_path):
    first_csv = "﻿a,b,c,d,e\n1,1,2025-01-02 03:04:05,1,\n\na,b,c,d,e\nx,y\n-2,2.5,,2025-01-02 03:04:05,\n"
    source = files(
        tmp_path, "csv", first_csv.encode(), b"A,c\n 1,\n", b"b\n", b"a\n\xff", None
    )
    assert sorted(ingestion.infer_csv_schema(spark, source).collect()) == [
        ("A", 1, 0, 0, 0, 0, 1, "string"),
        ("a", 1, 0, 2, 0, 0, 0, "bigint"),
        ("b", 2, 0, 1, 1, 0, 0, "double"),
        ("c", 2, 2, 0, 0, 1, 0, "timestamp"),
        ("d", 1, 0, 1, 0, 1, 0, "string"),
        ("e", 1, 2, 0, 0, 0, 0, "string"),
    ]


def test_unknown_columns_are_loaded_with_inferred_types(spark, tmp_path):
    first_csv = b"rig.no,hours,seenAt\n1,1,2025-01-02 03:04:05\nrig.no,hours,seenAt\n2,2 hrs,\n3,3\n"
    source = files(
        tmp_path, "csv", first_csv, b'seen_at,crew,hours\n,"a, b",2.5\n,7,4\n'
    )
    loaded_df = ingestion.ingest_csv_inferred(
        spark, source, str(tmp_path), min_share=0.7
    )
    expected_dtypes = [
        ("crew", "string"),
        ("hours", "double"),
        ("rig.no", "bigint"),
        ("seenAt", "timestamp_ntz"),
    ]
    assert loaded_df.dtypes[1:] == expected_dtypes
    seen_at = datetime(2025, 1, 2, 3, 4, 5)
    assert set(loaded_df.collect()) == {
        (1, None, 1, 1, seen_at),
        (2, "a, b", 2.5, None, None),
        (2, "7", 4, None, None),
    }
    reasons = {
        row.reason for row in read_output(spark, str(tmp_path), "quarantine").collect()
    }
    assert reasons == {"hours is not a valid double", "2 fields, not 3"}
    strict_df = ingestion.ingest_csv_inferred(spark, source, min_share=1)
    assert {row.hours for row in strict_df.collect()} == {"1", "2 hrs", "2.5", "4"}


def test_inferred_types_match_declared_schema_for_supplied_files(spark, supplied):
    inferred_df = ingestion.ingest_csv_inferred(spark, supplied)
    declared_df = ingestion.ingest_job_csv(spark, supplied)
    renames = {
        "source_file_id": "file_id",
        "jobID": "job_id",
        "workTime": "work_time",
        "createdDate": "created_date",
    }
    # Only the declared schema enforces a non-null job ID and an integer unit code (quantity).
    valid_df = inferred_df.filter("jobID IS NOT NULL AND coalesce(quantity % 1, 0) = 0")
    assert_same_rows(
        valid_df.select(*renames).withColumnsRenamed(renames),
        declared_df.select(*renames.values()),
    )


def test_audit_row_counts_reconcile_with_supplied_files(spark, supplied):
    audit = index_by_key(ingestion.audit_extract_files(spark, supplied), "file_id")
    loaded_counts = Counter(
        row.file_id
        for ingest in (ingestion.ingest_job_workbooks, ingestion.ingest_job_csv)
        for row in ingest(spark, supplied).filter(col("job_id").isNotNull()).collect()
    )
    deliveries = run_sql("FROM extract_files", supplied).to_pylist()
    assert {file_id: row.n_good for file_id, row in audit.items()} == {
        file["file_id"]: loaded_counts[file["file_id"]] for file in deliveries
    }
    for file in deliveries:
        row = audit[file["file_id"]]
        if file["file_type"] == "csv" and row.outcome == "read":
            records = list(
                csv.DictReader(
                    io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline="")
                )
            )
            assert row.n_good + row.n_bad == len(records)
            assert row.n_bad >= sum(
                not re.fullmatch(r"\d+", record["jobID"] or "") for record in records
            )
