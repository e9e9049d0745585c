"""Test reading CSV exports from disk. The malformed lines are synthetic test data."""

import csv
import gzip
import random
from dataclasses import replace

import pytest

from starmart.model import EXPORT_LINES
from starmart.plans.extract.inference import infer_export_schema
from starmart.plans.extract.inspection import check_export_files, drop_blank_structure
from starmart.plans.extract.scans import csv_scan, csv_scan_header_offset
from starmart.sources.exports import CUSTOMER_EXPORT, MissingExportError, open_delivery
from starmart.sources.quoted_lines import UnclosedQuoteError, join_quoted_lines
from starmart.sources.text_lines import read_lines
from tests.hand_worked import write_exports
from tests.support import collect_sorted_rows


def test_read_lines_preserves_order_across_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "3000")
    large_file_lines = [f"{i},ação\r{'x' * (i % 9)}." for i in range(3000)]
    files = {
        "vendas b+c%.csv": "\r\n".join(large_file_lines),
        "vendas a.csv": "1\n\n2\n",
        "other": "3",
    }
    write_exports(tmp_path, files)
    write_exports(
        tmp_path / "vendas antigas", {"vendas.csv": "not part of the delivery"}
    )
    (tmp_path / "vendas d.csv.gz").write_bytes(gzip.compress(b"4\n"))
    expected = [
        *(("vendas a.csv", line) for line in ("1", "", "2")),
        *(("vendas b+c%.csv", line) for line in large_file_lines),
        ("vendas d.csv.gz", "4"),
    ]
    lines = collect_sorted_rows(read_lines(spark, str(tmp_path), ["vendas"]))
    assert lines == [
        (position, *line) for position, line in enumerate(expected, start=1)
    ]


def test_columns_are_mapped_by_each_file_header(spark, tmp_path):
    header = "\ufeffId Cliente,Nome Completo,Genero"
    files = {
        "clientes_1.csv": f'{header}\n1," Ana, ""A""",NA\n\n2\n3,a,b,c\n',
        "clientes_2.csv": "Genero,Extra, Id Cliente\nF,x,4\n",
    }
    assert collect_sorted_rows(csv_scan(spark, write_exports(tmp_path, files))) == [
        (2, "clientes_1.csv", "1", ' Ana, "A"', None, None),
        (4, "clientes_1.csv", "2", None, None, None),
        (7, "clientes_2.csv", "4", None, "F", None),
    ]


def test_multiline_fields_round_trip(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "3000")
    rng = random.Random(0)
    records = [
        tuple("".join(rng.choices('ab,"\n ', k=rng.randint(1, 5))) for _ in range(4))
        for _ in range(500)
    ]
    with open(tmp_path / "clientes.csv", "w", newline="") as file:
        csv.writer(file).writerows([CUSTOMER_EXPORT.headers.values(), *records])
    spec = replace(CUSTOMER_EXPORT, multiline=True)
    actual = collect_sorted_rows(
        open_delivery(spark, tmp_path, [spec]).read(spec.table)
    )
    assert [row[2:] for row in actual] == records


def read_multiline_names(spark, folder, lines):
    write_exports(
        folder, {"clientes.csv": "\n".join(["Id Cliente,Nome Completo", *lines])}
    )
    spec = replace(CUSTOMER_EXPORT, multiline=True)
    return [
        row[3]
        for row in collect_sorted_rows(
            open_delivery(spark, folder, [spec]).read(spec.table)
        )
    ]


def test_quote_in_unquoted_field_does_not_join_lines(spark, tmp_path):
    names = ['Monitor 24"' if i in (50, 441) else "Cabo" for i in range(500)]
    assert (
        read_multiline_names(spark, tmp_path, [f"1,{name}" for name in names]) == names
    )


def test_multiline_field_has_no_line_limit(spark, tmp_path):
    value = "\n".join(['2,a "b"'] * 20_000)
    escaped = value.replace('"', '""')
    assert read_multiline_names(spark, tmp_path, [f'1,"{escaped}"', "3,Bia"]) == [
        value,
        "Bia",
    ]


@pytest.mark.parametrize("rest", [["3,Bia"], ["3,Bia", '4,"Davi"']])
def test_unclosed_quote_raises(spark, tmp_path, rest):
    with pytest.raises(UnclosedQuoteError, match="Line 3 of clientes.csv"):
        read_multiline_names(spark, tmp_path, ["1,Ana", '2,"Eva', *rest])


def test_quoted_lines_join_across_blocks_but_not_files(spark):
    rng, lines, expected = random.Random(1), [], []
    fields = ["a", 'b"', '"c"', '"\n"', '"d\n""e"",\n,"', '""', '"""\n\n"""']
    for file, start in (("a", -700), ("b", 2**14 - 700), ("c", 2**39 - 700)):
        for _ in range(400):
            record = ",".join(rng.choices(fields, k=3))
            expected.append((start, file, record))
            lines += [
                (pos, file, line) for pos, line in enumerate(record.split("\n"), start)
            ]
            start = lines[-1][0] + 1
    joined_df = join_quoted_lines(spark.createDataFrame(lines, EXPORT_LINES.ddl))
    assert collect_sorted_rows(joined_df, *EXPORT_LINES.columns) == expected


def test_city_column_takes_precedence_over_fallback_even_when_null(spark, tmp_path):
    files = {
        "lojas_1.csv": "a\n\n,\nb\nId Loja,Localidade,Cidade\n1,Grande Recife,\n",
        "lojas_2.csv": "a\nb\nc\nId Loja,Localidade\n2,Natal\n Id Loja ,Localidade\n,Olinda\n",
    }
    stores_df = csv_scan_header_offset(spark, write_exports(tmp_path, files))
    assert collect_sorted_rows(stores_df, "id_loja", "cidade") == [
        ("1", None),
        ("2", "Natal"),
    ]


@pytest.mark.parametrize("folder", ["", "absent"])
def test_missing_export_raises(spark, tmp_path, folder):
    write_exports(tmp_path, {"vendas.csv": "Data Venda\n"})
    with pytest.raises(MissingExportError):
        csv_scan(spark, str(tmp_path / folder))


def test_malformed_lines_are_quarantined(spark, tmp_path):
    files = {"clientes.csv": 'Id Cliente,Genero\n1,F\n2,M,extra\n"3,F\n'}
    quarantine_path = str(tmp_path / "quarantine")
    report_df = check_export_files(
        spark, write_exports(tmp_path / "exports", files), quarantine_path
    )
    missing_columns = "Nome Completo|Data de Nacimento"
    assert collect_sorted_rows(report_df) == [
        ("clientes.csv", "clientes", 1, 2, 3, missing_columns, False)
    ]
    assert collect_sorted_rows(spark.read.parquet(quarantine_path)) == [
        (3, "clientes.csv", "2,M,extra"),
        (4, "clientes.csv", '"3,F'),
    ]


def test_cleaned_records_keep_only_named_columns(spark, tmp_path):
    files = {"produtos.csv": "Id Produto,,Marca\n1,x,\nNA,x,\n,, \n"}
    output_path = tmp_path / "tidy"
    report_df = drop_blank_structure(
        spark, write_exports(tmp_path / "exports", files), str(output_path)
    )
    assert collect_sorted_rows(report_df) == [
        ("produtos.csv", "Id Produto|Marca", 1, 2, 1)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(output_path / "status=kept"))
    ) == [
        ("produtos.csv", 2, {"Id Produto": "1", "Marca": None}),
        ("produtos.csv", 4, {"Id Produto": None, "Marca": " "}),
    ]


def test_infers_types_and_date_formats(spark, tmp_path):
    lines = [
        f"{n}.0,{n}.5,2022-01-{n},{n}/1/2022,1/2/20{n},TRUE,n{n},"
        for n in range(10, 29)
    ]
    dirty_line = '29,"7.,5",junk,1/2/2022,3/4/2022,false,7,'
    text = "\n".join(
        ["id,price,iso,day first,either,flag,name,empty", *lines, dirty_line]
    )
    schema_df = infer_export_schema(
        spark, write_exports(tmp_path, {"vendas.csv": text})
    )
    assert [row[3:] for row in collect_sorted_rows(schema_df)] == [
        ("id", 20, "bigint", "bigint", None, 0),
        ("price", 20, "string", "decimal", None, 0),
        ("iso", 20, "string", "date", "yyyy-MM-dd", 1),
        ("day first", 20, "date", "date", "d/M/yyyy", 0),
        ("either", 20, "date", "date", "M/d/yyyy", 0),
        ("flag", 20, "boolean", "boolean", None, 0),
        ("name", 20, "string", "string", None, 0),
        ("empty", 0, "string", "string", None, 0),
    ]


def test_schema_inference_tolerates_dirty_data_across_all_exports(spark, sample_data):
    expected = {"Id": "bigint", "Qtd.": "bigint", "Data": "date"}
    expected |= dict.fromkeys(["Preco", "Preço", "Custo"], "decimal")
    columns = collect_sorted_rows(
        infer_export_schema(spark, sample_data), "column_name", "inferred_type"
    )
    assert columns == [
        (name, expected.get(name.split()[0], "string")) for name, _ in columns
    ]
