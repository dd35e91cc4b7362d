"""Tests for CSV datasets, deliveries, and the jobs that load and export them."""

import csv
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StringType

from seepmeter import BillingModel
from seepmeter.jobs import exports
from seepmeter.jobs.load import load_delivery, scan_table
from seepmeter.jobs.warehouse import rebuild_warehouse
from seepmeter.operators.reports import REPORTS, kpi_summary
from seepmeter.queries import QUERIES
from seepmeter.schemas import CUSTOMERS, PLANS, RENEWALS, STAR_TABLES
from seepmeter.sources.csv import read_csv, read_csv_columns, write_csv
from seepmeter.sources.delivery import LineTableDelivery, read_delivery
from seepmeter.sources.line_checks import REJECTION_REASONS, CsvLineValidator
from tests import small_business
from tests.support import (
    assert_same_rows,
    counting_calls,
    connect_duckdb,
    make_df,
    make_records,
    collect_rows,
    stopped_at,
)

RENEWAL_HEADER = ",".join(RENEWALS.names)
# Synthetic records, deliberately corrupted for these tests.
EXPECTED_LINE_VERDICTS = {
    "R1,S1,C1,2024-02-29,P,1,12.50": "loaded",
    '"R2","a ""b"", c\\",,"2024-01-01", ,-0,"-7"': "loaded",
    "R3,,,,,,": "loaded",
    "   ": "blank",
    "\t": "bad_shape",
    "R4,S1,C1,2024-01-01,P,1": "bad_shape",
    "R4,S1,C1,2024-01-01,P,1,1,": "bad_shape",
    'R4,"S1,C1,2024-01-01,P,1,1': "bad_shape",
    'R4,"S"1,C1,2024-01-01,P,1,1': "bad_shape",
    'R4,S"1,C1,2024-01-01,P,1,1': "bad_shape",
    ",S1,C1,never,P,1,1": "missing_key",
    '"",S1,C1,2024-01-01,P,1,1': "missing_key",
    "R5,S1,C1,2023-02-29,P,1,1": "bad_value",
    "R5,S1,C1,2024-1-1,P,1,1": "bad_value",
    "R5,S1,C1,2024-01-01,P,1.0,1": "bad_value",
    "R5,S1,C1,2024-01-01,P,2147483648,1": "bad_value",
    "R5,S1,C1,2024-01-01,P,1,1.005": "bad_value",
    "R5,S1,C1,2024-01-01,P,1,10000000000000000": "bad_value",
    "R5,S1,C1,2024-01-01,P,1,1 ": "bad_value",
    "R5,S1,C1,2024-01-01,P,1,1\n": "bad_value",
    "R5,S1,C1,2024-01-01,P,1,٣": "bad_value",
    RENEWAL_HEADER: "bad_value",
}


def make_renewal_delivery(spark, *lines):
    numbered_lines = enumerate([RENEWAL_HEADER, *lines], 1)
    rows = (
        ("fact_renewals", "r.csv", line_no, line) for line_no, line in numbered_lines
    )
    lines = make_records("table_name file_name line_no raw_line", *rows)
    return LineTableDelivery(make_df(spark, "csv_lines", lines))


def write_delivery(delivery_dir: Path, tables: dict) -> str:
    delivery_dir.mkdir()
    for name, rows in tables.items():
        with open(
            delivery_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, STAR_TABLES[name].names)
            writer.writeheader()
            writer.writerows(rows)
    return str(delivery_dir)


def parse_dataset(dataset_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Read a CSV dataset's part files without Spark and return the header and records."""
    parts = []
    for part in sorted(dataset_dir.glob("part-*.csv")):
        with open(part, newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts[0][0], [record for part in parts for record in part[1:]]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text(' ,"\\\r\n\t#aé😀', max_size=6), min_size=40, max_size=60
    )
)
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, texts):
    rows = make_records("customer_id acquisition_channel", *zip(texts, reversed(texts)))
    path = tmp_path_factory.mktemp("trip") / "customers.csv"
    reloaded_df = write_csv(make_df(spark, "dim_customers", rows), str(path))
    expected = [tuple(value or None for value in row.values()) for row in rows]
    assert_same_rows(
        collect_rows(reloaded_df, "customer_id", "acquisition_channel"), expected
    )


def test_read_csv_raises_on_swapped_columns(spark, tmp_path):
    path = tmp_path / "plans.csv"
    path.write_text(
        "plan_name,plan_id,billing_cycle,monthly_price,tier_rank\na,b,c,1,1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(path), PLANS).collect()


def test_read_csv_columns_selects_by_name_and_ignores_extra_columns(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_bytes(
        b"age,segment,customer_id,signup_date,region,acquisition_channel\r\n"
        b"9,Shop,C1,2024-01-02,,Ad\r\n"
    )
    df = read_csv_columns(spark, str(path), CUSTOMERS)
    assert collect_rows(df) == [("C1", "2024-01-02", None, "Shop", "Ad")]
    with pytest.raises(ValueError, match="lacks the columns plan_id"):
        read_csv_columns(spark, str(path), PLANS)


def test_blank_file_reads_as_empty_table(spark, tmp_path):
    (tmp_path / "plans.csv").write_bytes(b"\r\n")
    assert read_csv_columns(spark, str(tmp_path / "plans.csv"), PLANS).collect() == []


@pytest.mark.parametrize("by_name", [False, True])
def test_validator_assigns_first_matching_verdict_to_each_line(spark, by_name):
    validated_df = CsvLineValidator(
        make_renewal_delivery(spark, *EXPECTED_LINE_VERDICTS), by_name=by_name
    ).check("fact_renewals")
    verdicts = validated_df.where("counter > 1").orderBy("counter").collect()
    assert (
        dict(
            zip(
                EXPECTED_LINE_VERDICTS, (line.verdict for line in verdicts), strict=True
            )
        )
        == EXPECTED_LINE_VERDICTS
    )


def test_scan_casts_valid_records_and_counts_rejects(spark):
    valid_df, rejected_count = scan_table(
        make_renewal_delivery(spark, *EXPECTED_LINE_VERDICTS), "fact_renewals"
    )
    assert sorted(collect_rows(valid_df.drop("file_name"))) == [
        ("R1", "S1", "C1", "2024-02-29", "P", 1, 12.5),
        ("R2", 'a "b", c\\', None, "2024-01-01", " ", 0, -7),
        ("R3", None, None, None, None, None, None),
    ]
    assert rejected_count == sum(
        verdict in REJECTION_REASONS for verdict in EXPECTED_LINE_VERDICTS.values()
    )


def test_very_long_quoted_field_is_not_truncated(spark):
    text = 'so "long", ' * 50_000
    line = 'R1,"' + text.replace('"', '""') + '",,,,,'
    valid_df, _ = scan_table(make_renewal_delivery(spark, line), "fact_renewals")
    assert valid_df.first().subscription_id == text


def test_lines_are_numbered_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "fact_payments").mkdir()
    files = {"dim_plans_1.csv": 900, "fact_payments/part 1.csv": 300, "other.csv": 2}
    for name, line_count in files.items():
        (tmp_path / name).write_text(
            "".join(f"{n}\r\n" for n in range(1, line_count + 1)), newline=""
        )
    delivery = read_delivery(spark, str(tmp_path))
    unnumbered_df = delivery.lines(lit(True))
    lines_df = delivery.numbered(unnumbered_df, among=unnumbered_df)
    assert lines_df.where("line_no <> raw_line").isEmpty()
    line_counts = dict(lines_df.groupBy("table_name").count().collect())
    assert line_counts == {"dim_plans": 900, "fact_payments": 300, "": 2}


def test_load_keeps_reject_line_numbers_without_checkpointing_raw_lines(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    lines = [RENEWAL_HEADER, *(f"R{n},S,C,2024-01-01,P,1,{n}" for n in range(2, 401))]
    lines[1], lines[99], lines[249], lines[399] = "short", "", RENEWAL_HEADER, ",,,,,,"
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "fact_renewals.csv").write_text("\n".join(lines))
    (tmp_path / "raw" / "notes.csv").write_text("title\nremark\n")
    with counting_calls(
        type(spark.range(0)), "checkpoint", lambda df: df.columns
    ) as checkpoints:
        delivery = read_delivery(spark, str(tmp_path / "raw"))
        result = load_delivery(spark, delivery, str(tmp_path / "out"))
    assert not any("raw_line" in columns for columns in checkpoints)
    assert sorted(collect_rows(result.quarantine, "line_no", "verdict")) == [
        (2, "bad_file"),
        (2, "bad_shape"),
        (250, "bad_value"),
        (400, "missing_key"),
    ]
    counts = dict(result.verdicts.groupBy("verdict").sum("line_count").collect())
    assert (counts["header"], counts["blank"], counts["loaded"]) == (2, 1, 395)
    assert result.model.renewals.count() == 395


def test_scan_opens_only_files_of_requested_table(spark, tmp_path):
    delivery = read_delivery(
        spark, write_delivery(tmp_path / "raw", small_business.TABLES)
    )
    (tmp_path / "raw" / "fact_renewals.csv").unlink()
    valid_df, rejected_count = scan_table(delivery, "fact_payments")
    assert (valid_df.count(), rejected_count) == (8, 0)


def test_rebuild_by_name_resolves_columns_from_each_file_header(spark, tmp_path):
    schema_header = ",".join(CUSTOMERS.names)
    files = {
        "a": f"{schema_header},age\nC1,2024-01-02,East,Shop,Ad,9\nC2,2024-01-02,East,Shop,Ad\n",
        "b": 'Region,x.y,segment,"region",x.y,signup_date,acquisition_channel,customer_id\n'
        'a,"b,c",Studio,West,d,,,C3\n'
        "a,b,Studio,West,d,,,\n"
        "a,b,Studio,West,d,soon,,C4\n",
        "c": f"{schema_header},region\nC5,,,,,\n",
        "d": f"{schema_header.replace('segment', 'segment ')}\nC6,,,,\n",
    }
    (tmp_path / "raw").mkdir()
    for name, content in files.items():
        (tmp_path / "raw" / f"dim_customers_{name}.csv").write_text(content)
    output_dir = tmp_path / "out"
    totals_df = QUERIES["csv_rebuild_by_name"](
        spark, str(tmp_path / "raw"), output_dir=str(output_dir)
    )

    assert totals_df.count() == sum(map(len, STAR_TABLES.values()))
    assert collect_rows(
        totals_df.where("table_name = 'dim_customers'").drop("table_name")
    ) == [
        ("customer_id", 2, 0, 4),
        ("signup_date", 2, 1, 19724),
        ("region", 2, 0, 8),
        ("segment", 2, 0, 10),
        ("acquisition_channel", 2, 1, 2),
    ]
    header, exported = parse_dataset(output_dir / "export" / "dim_customers.csv")
    assert header == [*CUSTOMERS.names, "Region_2", "age", "x.y", "x.y_2"]
    assert [row[5:] for row in sorted(exported)] == [
        ["", "9", "", ""],
        ["a", "", "b,c", "d"],
    ]
    reject_counts_df = (
        spark.read.parquet(str(output_dir / "quarantine")).groupBy("verdict").count()
    )
    assert dict(reject_counts_df.collect()) == dict(
        zip(REJECTION_REASONS, (2, 1, 1, 1))
    )


def test_reordered_and_extra_columns_do_not_change_control_totals(
    spark, small, tmp_path
):
    for name, rows in small_business.TABLES.items():
        (tmp_path / "raw" / name).mkdir(parents=True)
        with open(tmp_path / "raw" / name / "part.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, ["note", *reversed(STAR_TABLES[name].names)])
            writer.writeheader()
            writer.writerows(rows)
    totals_df = QUERIES["csv_rebuild_by_name"](spark, str(tmp_path / "raw"))
    expected_df = exports.star_schema_export(small, str(tmp_path / "star"))
    assert_same_rows(totals_df.collect(), expected_df.collect())


def test_interrupted_export_leaves_no_stale_index(small, tmp_path):
    exports.report_bundle_export(small, str(tmp_path))
    with stopped_at(exports, "write_csv", call=5):
        exports.report_bundle_export(small, str(tmp_path))
    assert not any(part.read_text() for part in (tmp_path / "index.csv").glob("part-*"))


def test_load_counts_reconcile_with_input_lines(spark, awkward_dir, tmp_path):
    delivery = read_delivery(spark, awkward_dir)
    lines_df = delivery.rows.drop("line_id")
    result = load_delivery(spark, delivery, str(tmp_path))
    counts = dict(result.verdicts.groupBy("verdict").sum("line_count").collect())
    assert len(counts) == 7
    assert sum(counts.values()) == lines_df.count()
    assert sum(spark.table(name).count() for name in STAR_TABLES) == counts["loaded"]
    assert result.quarantine.count() == sum(
        counts[verdict] for verdict in REJECTION_REASONS
    )
    assert result.quarantine.drop("verdict").exceptAll(lines_df).isEmpty()


def test_rebuild_from_files_fully_overwrites_previous_run(
    spark, small, awkward_dir, tmp_path
):
    output_dir = tmp_path / "out"
    rebuild_warehouse(spark, awkward_dir, str(output_dir))
    raw_dir = write_delivery(tmp_path / "raw", small_business.TABLES)
    exported = rebuild_warehouse(spark, raw_dir, str(output_dir)).reports

    row_counts = {name: len(rows) for name, rows in small_business.TABLES.items()}
    for report in REPORTS:
        expected = report.build(small).collect()
        assert_same_rows(exported[report.view].collect(), expected)
        row_counts[report.view] = len(expected)
    assert collect_rows(spark.table("v_kpi_summary")) == collect_rows(
        kpi_summary(small)
    )
    assert spark.read.parquet(str(output_dir / "quarantine")).isEmpty()
    _, manifest = parse_dataset(output_dir / "manifest.csv")
    assert {name: int(row_count) for name, _, row_count in manifest} == row_counts
    for name, row_count in row_counts.items():
        assert len(parse_dataset(output_dir / "export" / f"{name}.csv")[1]) == row_count


def test_reports_stay_sorted_across_part_files(
    spark, like_a_cluster, awkward_dir, tmp_path
):
    exports.export_reports(BillingModel.from_folder(spark, awkward_dir), str(tmp_path))
    months = [
        record[0] for record in parse_dataset(tmp_path / "v_failed_payments.csv")[1]
    ]
    assert months == sorted(months)


def test_control_totals_match_source_rows(spark, awkward_dir):
    def to_control_value(value, data_type):
        if isinstance(data_type, DateType):
            return data_type.toInternal(value)
        return len(value) if isinstance(data_type, StringType) else value

    expected = []
    for name, schema in STAR_TABLES.items():
        columns = zip(*connect_duckdb(awkward_dir).table(name).fetchall())
        for field, values in zip(schema, columns):
            control_values = [
                to_control_value(value, field.dataType)
                for value in values
                if value not in (None, "")
            ]
            expected.append(
                (
                    name,
                    field.name,
                    len(values),
                    len(values) - len(control_values),
                    sum(control_values),
                )
            )
    assert_same_rows(
        QUERIES["star_schema_export"](spark, awkward_dir).collect(), expected
    )


def test_exported_model_round_trips(spark, small, tmp_path):
    exports.star_schema_export(small, str(tmp_path))
    reloaded_model = BillingModel.from_folder(spark, str(tmp_path))
    for name in STAR_TABLES:
        assert_same_rows(
            reloaded_model.tables[name].collect(), small.tables[name].collect()
        )


@pytest.mark.parametrize(
    "name", ["warehouse_rebuild", "csv_model_load", "star_schema_export"]
)
@pytest.mark.parametrize("output", ["raw", "raw/out", "other/../raw/"])
def test_jobs_refuse_to_write_inside_csv_input_dir(spark, tmp_path, name, output):
    raw_dir = write_delivery(tmp_path / "raw", small_business.TABLES)
    with pytest.raises(ValueError, match="must lie outside"):
        QUERIES[name](spark, raw_dir, output_dir=f"{tmp_path}/{output}")
