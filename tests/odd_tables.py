"""Generators for small tables of edge-case rows. All names and malformed values are synthetic."""

import random
from datetime import date
from decimal import Decimal

from starmart.model import (
    CALENDAR,
    CUSTOMERS,
    EXPORT_LINES,
    FACTS,
    PRODUCTS,
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_SALES,
    RAW_STORES,
    STORES,
)
from starmart.sources.exports import EXPORT_KINDS
from tests.support import OLDER_CALENDAR, calendar_row, days_from, make_fact

BIG_ID = 7_000_000_000_001
INVALID_VALUES = [
    None,
    "",
    " ",
    "abc",
    "1,5",
    "1d",
    "nan",
    "inf",
    "#REF!",
    "\x017",
    "٣",
    "1e",
    ".",
    "--1",
]
NAMES = [
    None,
    "",
    " Ana ",
    "Joa\u0303o",
    "João",
    'a "b", c',
    "x" * 151,
    "😀" * 150,
    "NA",
]
PLACES = [
    None,
    "",
    " \t",
    "Recife",
    " Recife\u00a0",
    "recife",
    "Não Informado",
    "y" * 101,
]
CATEGORIES = [None, "", "Telas", "telas", "Telas ", "Cabos"]
GENDERS = [None, "M", " f\t", "feminino", "MASCULINO\u00a0", "X"]
QUANTITIES = [
    "1",
    "2",
    "3",
    "0",
    "-1",
    "2.9",
    "-1.6",
    ".5",
    "1e1",
    " 4 ",
    "2147483648",
    "+2.",
]
AMOUNTS = [
    "10",
    "41.,9",
    "0.335",
    "-0.005",
    ".,5",
    "1e3",
    "7.",
    "3e15",
    "2.0000005",
    "\u20035.5\n",
]
DATES = [
    *(
        "2021-03-01",
        "2022-01-02",
        "2022-01-09",
        "2022-02-28",
        "2024-02-29",
        "2023-12-31 23:59:59",
    ),
    *(
        "1/2/2022",
        "02/28/2022",
        " 2022-03-05\u00a0",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
    *(
        "2023-02-29",
        "0000-01-01",
        "13/2/2022",
        "2022-1-2",
        "2022-01-02 24:00:00",
        "2022-01",
        None,
    ),
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    raw_tables = _generate_extracted_records(rng)
    return {
        **_generate_mart_tables(rng),
        **raw_tables,
        EXPORT_LINES: _generate_export_lines(rng, raw_tables),
    }


def _generate_mart_tables(rng):
    choice = rng.choice
    birthdays = [date(2020, 2, 29), date(2021, 2, 28), date(2021, 3, 1)]
    sampled_days = rng.sample(days_from(date(2019, 1, 1), 1095), 60)
    days = sorted({*birthdays, *sampled_days, *days_from(date(2021, 12, 20), 9)})
    birth_dates = [
        None,
        date(2000, 2, 29),
        date(1900, 1, 1),
        date(2020, 6, 1),
        date(2011, 3, 1),
    ]
    prices = [None, Decimal(0), Decimal("9.99"), Decimal(10), Decimal(40)]
    customer_keys = [1] * 20 + [None, 999, *range(2, 26)]
    product_keys = [2] * 8 + [None, 999, *range(1, 14)]
    facts = []
    for visit in range(260):
        customer_key = choice(customer_keys)
        store_key = choice([1, 1, 1, 2, 3, 4, 5, 6, None, 999])
        sale_date = choice([*days, None, date(1900, 1, 1)])
        for line in range(choice([1, 1, 2, 4, 7])):
            measures = map(
                choice, ([1, 1, 2, 5, 0, -1], [0, 0, 0, 1, 3], [10, 10, 1, 31, 0, -4])
            )
            facts.append(
                make_fact(
                    visit * 100_000 + line,
                    customer_key,
                    choice(product_keys),
                    store_key,
                    sale_date,
                    *measures,
                )
            )
    facts += [
        (-key, *row[1:]) for key, row in enumerate(rng.sample(facts, 12), start=1)
    ]
    facts += [
        (
            *make_fact(-100, product=14, store=7, day=days[0], sold=0, returned=1)[:-1],
            None,
        ),
        (*make_fact(-101, customer=26, product=15, day=days[1])[:-1], Decimal("4.02")),
        make_fact(
            -102, customer=27, product=16, store=8, day=days[1], sold=1, returned=1
        ),
    ]
    return {
        CALENDAR: [calendar_row(day) for day in days],
        OLDER_CALENDAR: [
            (*calendar_row(day)[:7], "?") for day in (date(2018, 5, 1), days[0])
        ],
        CUSTOMERS: [
            (
                key,
                2 * key - 1,
                choice(NAMES[1:]),
                choice([None, "Feminino", "Masculino"]),
                choice(birth_dates),
            )
            for key in (*range(1, 29), 40)
        ],
        PRODUCTS: [
            (
                key,
                20 - key,
                choice(NAMES[1:]),
                choice(CATEGORIES),
                choice(PLACES),
                choice(prices),
                None,
            )
            for key in range(1, 18)
        ],
        STORES: [
            (
                key,
                key or BIG_ID,
                choice([None, "Loja"]),
                *(choice(PLACES[:4]) for _ in range(3)),
            )
            for key in range(10)
        ],
        FACTS: facts,
    }


def _generate_extracted_records(rng):
    choice = rng.choice

    def make_cell(candidates):
        return choice(INVALID_VALUES) if rng.random() < 0.08 else choice(candidates)

    def make_id_cell(upper_bound):
        id_value = choice(
            [1, 1, BIG_ID, *(rng.randrange(upper_bound) for _ in range(6))]
        )
        return make_cell(
            [f"{id_value}"] * 4
            + [f"{id_value}.0", f" 00{id_value}", f"+{id_value}0e-1\u00a0"]
        )

    def make_rows(count, row_factory):
        positions = rng.sample(range(-(2**40), 2**40, 2**13), count // 2)
        positions += rng.sample(range(1, 2**13), count - len(positions))
        return [(position, *row_factory()) for position in positions]

    def make_sale():
        file_name = choice(
            ["vendas_a.csv"] * 3 + ["vendas b/%20=.csv", "", "vendas_é.csv"]
        )
        ids = make_id_cell(70), make_id_cell(26), make_id_cell(14)
        return (
            file_name,
            choice(DATES),
            *ids,
            make_cell(QUANTITIES),
            make_cell(QUANTITIES),
            make_cell(AMOUNTS),
        )

    def make_product():
        return (
            make_id_cell(24),
            *map(choice, (NAMES, CATEGORIES, PLACES)),
            make_cell(AMOUNTS),
            make_cell(AMOUNTS),
        )

    return {
        RAW_CUSTOMERS: make_rows(
            120,
            lambda: (make_id_cell(66), choice(NAMES), choice(GENDERS), choice(DATES)),
        ),
        RAW_PRODUCTS: make_rows(50, make_product),
        RAW_STORES: make_rows(
            40,
            lambda: (make_id_cell(13), choice(PLACES), choice(PLACES), choice(PLACES)),
        ),
        RAW_SALES: make_rows(900, make_sale),
    }


def _generate_export_lines(rng, raw_tables):
    files = {
        "notas.txt": ["Id Cliente", "1"],
        "clientes_quebrado.csv": ['"Id Cliente,Genero', "1,F"],
        "clientes_marca.csv": [
            "\ufeff  ",
            "\ufeffId Cliente,Genero,Genero, ",
            "5,F,M",
            ",,M,x",
        ],
        "lojas_curto.csv": ["Cadastro", "", "Id Loja"],
        "produtos_vazio.csv": ["  "],
        "produtos_sem_nomes.csv": [",Unnamed: 1", "a,b"],
        "vendas_sem_linhas.csv": ["Data Venda,Extra"],
    }
    for kind in EXPORT_KINDS:
        for part in range(2):
            records = [
                dict(zip(kind.table.columns, row))
                for row in raw_tables[kind.table][part::2]
            ]
            columns = rng.sample([*kind.headers, "extra"], len(kind.headers) + 1)
            header = {"extra": "Unnamed: 3" if part else "Observação", **kind.headers}
            if part and "cidade" in header:
                header["cidade"] = " Localidade"
                columns.remove("pais")
            lines = ["Cadastro", " ", ",,", '"sem fim'] if kind.preamble_lines else []
            for record in [header, *records, header, {}]:
                lines.append(
                    ",".join(
                        _format_csv_cell(rng, record.get(column)) for column in columns
                    )
                )
                if record is not header and rng.random() < 0.1:
                    malformed_lines = [
                        "",
                        "  ",
                        "\t",
                        "7",
                        '1,"a"b',
                        '1,a"b',
                        '"1',
                        '"""',
                        ",",
                        '"NA",""',
                    ]
                    lines.append(rng.choice([*malformed_lines, f"{lines[-1]},"]))
            files[f"{kind.prefix}_{9 - part}.csv"] = [
                "\ufeff" * part + lines[0],
                *lines[1:],
            ]
    all_lines = [
        (file_name, line) for file_name, lines in files.items() for line in lines
    ]
    return [
        (3 * position, file_name, line)
        for position, (file_name, line) in enumerate(all_lines)
    ]


def _format_csv_cell(rng, text):
    text = rng.choice(["", "NULL", "#N/A"]) if text is None else text.replace("\n", " ")
    should_quote = "," in text or text.startswith('"') or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if should_quote else text
