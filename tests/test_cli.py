"""End-to-end CLI tests, starting from a folder of CSV exports."""

import pytest

from starmart.catalog import discover_jobs, get_job_summary
from starmart.cli import main
from starmart.model import FACTS, MART_TABLES
from starmart.plans.transform.dimensions import build_dim_calendar
from starmart.sources.snapshots import open_snapshot, shallow_clone
from tests.hand_worked import EXPORTS, write_exports
from tests.support import file_listing, collect_sorted_rows

PREFIX_OVERRIDE_ARGS = ["--vendas", "Base de vendas"]


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    files = {
        name.replace("vendas", "Base de vendas"): text for name, text in EXPORTS.items()
    }
    return write_exports(tmp_path_factory.mktemp("exports"), files)


@pytest.fixture(scope="module")
def mart(spark, exports, tmp_path_factory):
    mart_path = str(tmp_path_factory.mktemp("mart"))
    assert main(["load", exports, mart_path, "--by-file", *PREFIX_OVERRIDE_ARGS]) == 0
    return mart_path


@pytest.fixture
def copy(spark, mart, tmp_path):
    return shallow_clone(
        open_snapshot(spark, mart), MART_TABLES, tmp_path / "copy"
    ).root


def test_validate_is_read_only_and_fails_only_in_strict_mode(mart):
    files_before = file_listing(mart)
    assert (main(["validate", mart]), main(["validate", mart, "--strict"])) == (0, 1)
    assert file_listing(mart) == files_before


def test_sql_command_queries_mart(mart, capsys):
    query = """SELECT t.ano, sum(f.receita_liquida) AS revenue
               FROM fato_vendas f JOIN dim_tempo t USING (sk_tempo) GROUP BY t.ano"""
    assert main(["sql", mart, query]) == 0
    assert "|2022|2799.80|" in capsys.readouterr().out


def test_run_writes_report(mart, tmp_path):
    output = tmp_path / "report"
    options = ["--set", "size=1", "--output", str(output), "--format", "csv"]
    assert main(["run", "top_products", mart, *options]) == 0
    (file,) = output.glob("*.csv")
    assert file.read_text().splitlines()[1:] == ["20,Monitor,Telas,1,2278.80,778.80"]


def test_reload_replaces_facts_by_source_file(spark, exports, copy):
    for _ in range(2):
        assert main(["reload", exports, copy, *PREFIX_OVERRIDE_ARGS]) == 0
    keys = collect_sorted_rows(open_snapshot(spark, copy).read(FACTS), "sk_venda")
    assert keys == [(key,) for key in range(15, 22)]


def test_reload_rejects_exports_not_loaded_by_file(spark, exports, tmp_path, caplog):
    assert main(["load", exports, str(tmp_path), *PREFIX_OVERRIDE_ARGS]) == 0
    assert main(["reload", exports, str(tmp_path), *PREFIX_OVERRIDE_ARGS]) == 1
    assert "Base de vendas 2022.csv" in caplog.text
    assert open_snapshot(spark, tmp_path).read(FACTS).count() == 7


def test_load_rejects_files_with_wrong_delimiter(spark, copy, tmp_path, caplog):
    files = EXPORTS | {"vendas 2022.csv": EXPORTS["vendas 2022.csv"].replace(",", ";")}
    assert main(["load", write_exports(tmp_path / "exports", files), copy]) == 1
    assert "vendas 2022.csv lacks Data Venda, Id Cliente" in caplog.text
    assert open_snapshot(spark, copy).read(FACTS).count() == 7


def test_run_filters_by_date_range(mart, capsys):
    assert (
        main(["run", "yearly_reconciliation", mart, "--set", "since=2024-01-01"]) == 0
    )
    stdout = capsys.readouterr().out
    assert "|2024|" in stdout and "|2022|" not in stdout


def test_extract_stream_and_compact(spark, exports, copy, tmp_path, capsys):
    raw_path = str(tmp_path / "records")
    assert main(["extract", exports, raw_path, *PREFIX_OVERRIDE_ARGS]) == 0
    for name in ("raw_vendas", "raw_produtos"):
        raw_df = open_snapshot(spark, raw_path).read_as_stored(name)
        raw_df.repartition(2).write.parquet(
            str(tmp_path / "landing" / f"{name}.parquet")
        )
    assert (
        main(
            ["stream", "facts", str(tmp_path / "landing"), copy, "--files-per-batch=1"]
        )
        == 0
    )
    assert main(["maintain", copy, "--compact"]) == 0
    assert f"{copy}/fato_vendas/" in capsys.readouterr().out
    assert open_snapshot(spark, copy).read(FACTS).count() == 7 + 7


def test_extract_parses_day_first_dates(spark, tmp_path):
    files = {
        name: text for name, text in EXPORTS.items() if not name.startswith("vendas")
    }
    files["vendas.csv"] = "Data Venda\n2/1/2022\n13/02/2022\n2/13/2022\n2022-03-04\n"
    exports_path = write_exports(tmp_path / "exports", files)
    raw_path = str(tmp_path / "records")
    assert main(["extract", exports_path, raw_path, "--day-first"]) == 0
    date_keys = collect_sorted_rows(build_dim_calendar(spark, raw_path), "sk_tempo")
    assert date_keys == [(20220102,), (20220213,), (20220304,)]


def test_user_error_logs_message_and_exits_nonzero(spark, tmp_path, caplog):
    assert main(["run", "top_products", str(tmp_path)]) == 1
    assert "There is no table fato_vendas" in caplog.text
    assert main(["run", "top_products", str(tmp_path), "--set", "size=many"]) == 1
    assert "top_products takes size=<int>" in caplog.text


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and get_job_summary(job) in stdout
        for name, job in discover_jobs().items()
    )
