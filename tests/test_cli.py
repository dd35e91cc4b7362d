import pytest

from seepmeter.cli import main
from seepmeter.measures import MEASURES
from seepmeter.queries import QUERIES
from seepmeter.sources.csv import read_csv
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_queries_and_measures(capsys):
    main(["list"])
    assert set(capsys.readouterr().out.split()) >= {*QUERIES, *MEASURES}


def test_run_forwards_assumptions_and_writes_csv(spark, small_dir, tmp_path):
    assumptions = ["--as-of", "2024-07-01", "--gross-margin", "0.5"]
    main(
        [
            "run",
            "kpi_summary",
            "--data",
            small_dir,
            "--csv",
            str(tmp_path),
            *assumptions,
        ]
    )
    assert collect_rows(read_csv(spark, str(tmp_path / "kpi_summary.csv")), "clv") == [
        (176.05,)
    ]


def test_run_set_option_overrides_query_parameters(small_dir, capsys):
    main(
        [
            "run",
            "expired_arr_matrix",
            "--set",
            "regions",
            "East,West",
            "--data",
            small_dir,
        ]
    )
    assert "|Studio|NULL|228.00|NULL|" in capsys.readouterr().out.replace(" ", "")


def test_measure_groups_and_filters(small_dir, capsys):
    filters = ["--where", "tier_rank", "2", "--where", "tier_rank", "3"]
    main(["measure", "mrr", "--by", "region", *filters, "--data", small_dir])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|East|49.00|" in stdout
    assert "West" not in stdout


def test_sql_reads_report_views(small_dir, capsys):
    main(
        [
            "sql",
            "SELECT max(monthly_loss) FROM v_leakage_root_cause",
            "--data",
            small_dir,
        ]
    )
    assert "68.00" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "revenue_trend", "--as-of", "2024-01-01"], "does not take as_of"),
        (["run", "revenue_forecast", "--set", "first_month", "soon"], "soon"),
        (["sql", "SELECT * FROM v_profit"], "v_profit"),
        (["measure", "mrr", "--by", "status"], "ambiguous"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    small_dir, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main([*arguments, "--data", small_dir])
    assert complaint in capsys.readouterr().err
