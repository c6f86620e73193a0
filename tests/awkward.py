"""A small edge-case dataset with ties, nulls, extreme values, hot keys and malformed text.

All data is synthetic: the names, tax IDs, phone numbers and emails do not belong to real people,
and the CSV lines and JSON messages are deliberately corrupted. Values are sampled from small pools
so that collisions are frequent.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from strata.model import CUSTOMERS, PRODUCTS, SALES
from strata.sources.dataset import SCHEMAS

LONG_MAX = 2**63 - 1
ONE_MICROSECOND = timedelta(microseconds=1)

SALE_IDS = [*range(-2, 220), LONG_MAX, -LONG_MAX - 1, *[7] * 110]
CUSTOMER_IDS = [None, None, -1, 0, LONG_MAX, *range(1, 14), *[3] * 9]
PRODUCT_IDS = [None, 0, *range(1, 9), 99]
QUANTITIES = [None, 0, -2, 127, 128, -129, 40_000, *[1, 1, 2, 3] * 4]
PRICES = [
    None,
    0.0,
    -0.0,
    -5.5,
    99_999.99,
    *[0.01, 0.07, 1.15, 33.33, 50.0, 100.0, 1000.0] * 2,
]
TEXTS = [
    None,
    "",
    " ",
    "Sul",
    " Sul ",
    "SUL",
    "\tSul",
    "Sul\u00a0",
    "*",
    "é",
    "e\u0301",
]
TEXTS += ["😀", "\uffee", "NAO_INFORMADO", "SEM_CATEGORIA", 'a,"b"\nc', "x" * 3000]

_BOUNDARY_TIMES = [
    datetime(2026, 6, 1),
    datetime(2026, 6, 2),
    datetime(2026, 7, 1),
    datetime(2026, 7, 21),
]
SALE_TIMES = [None, datetime(1969, 12, 31, 23, 59, 59), datetime(2020, 2, 29)]
SALE_TIMES += [datetime(2025, 7, 22), datetime(2026, 4, 28)]
SALE_TIMES += [
    boundary + offset
    for boundary in _BOUNDARY_TIMES
    for offset in (-ONE_MICROSECOND, timedelta(0), ONE_MICROSECOND)
]
# A nonexistent and an ambiguous time at DST transitions in the test session's time zone.
SALE_TIMES += [datetime(2026, 3, 8, 2, 30), datetime(2025, 11, 2, 1, 30)]
LOAD_TIMES = [
    *_BOUNDARY_TIMES,
    _BOUNDARY_TIMES[2] + ONE_MICROSECOND,
    datetime(2026, 6, 4),
    datetime(2026, 6, 30, 2),
]
LOAD_TIMES += [datetime(2025, 8, 4), datetime(2025, 8, 5), datetime(2026, 8, 4, 2)]

NUMBER_STRINGS = [
    None,
    "",
    "000.000.000-00",
    "123",
    "123456789012",
    "١٢٣٤٥٦٧٨٩٠١",
    "n/d",
    "😀\n",
]
NUMBER_STRINGS += [f"{n}00.000.000-01" for n in range(10)] + [
    f"{n}0000000001" for n in range(10)
]
NUMBER_STRINGS += [f"(00) 00000-{n:04d}" for n in range(1, 60)]
EMAILS = [None, "", "@", "none", "É@example.org", "é@example.org", " A1@EXAMPLE.ORG "]
EMAILS += [f"a{n}@example.org" for n in range(70)]
REASONS = [
    None,
    "",
    "quebrado",
    "ligue\n(00) 00000-0001 ou a.b@example.org.",
    "100000000012",
]
REASONS += [
    "x" * 20_000 + " 100.000.000-01",
    "cpf10000000001",
    "a@b",
    "a@example.org@example.org",
]

_SALES_HEADER = ",".join(SALES.columns)
_MALFORMED_SALES_LINES = [
    " 500 , +1 ,007, 2 , 10.50 , 2026-07-21 10:00:00 , app ",
    '"501","1","1","1","61,75","2026-07-21 10:00:00","a,""b"""',
    '502,1,1,1,"2.300,00",21/07/2026,""',
    "503,x,1e3,2147483648,NaN,2026-02-30 10:00:00,😀",
    "9223372036854775808,1,1,1.0,1.,2026-07-21 24:00:00,loja",
    "504,1,1,1,.5,2026-07-21T10:00:00,c:\\",
    ",1,1,1,1.00,2026-07-21 10:00:00,loja",
    "505, ,1,-1,-1.00,2026-03-08 02:30:00," + "x" * 70_000,
    "506,1,1",
    "506,1,1",
    "507,1,1,1,1.00,2026-07-21 10:00:00,loja,surplus",
    "#508,1,1,1,1.00,2026-07-21 10:00:60,loja",
    ",,,,,,",
    _SALES_HEADER,
]

# Per file: table, partition day in July, file name, arrival delay in days, header and lines.
LANDING_FILES = [
    (
        "vendas",
        21,
        "clean",
        1,
        _SALES_HEADER,
        ["7,2,2,1,5.00,2026-07-21 08:00:00,loja"] * 2,
    ),
    ("vendas", 21, "broken", 1.1, _SALES_HEADER, _MALFORMED_SALES_LINES),
    (
        "vendas",
        22,
        "lá te+%20[1]",
        9,
        "Canal, ID Venda ,Obs.1",
        ["app,8,hello", "app,600,"],
    ),
    ("vendas", 24, "keyless", 1, "canal,quantidade", ["app,3000000000", "app,1"]),
    (
        "vendas",
        28,
        "reordered",
        1,
        "canal,data_venda,valor_unit,quantidade,id_produto,id_cliente,id_venda",
        [
            "app,2020-02-29 00:00:00,7,1,1,3,9",
            ",,,,,,10",
            "web,2026-08-01 00:00:00,1,1,50,50,500",
        ],
    ),
    (
        "clientes",
        21,
        "all",
        1,
        ",".join(CUSTOMERS.columns),
        ['3,"Ana, B",Norte', "x,,", "4,,"],
    ),
    (
        "clientes",
        30,
        "more",
        3,
        "id_cliente,regiao,cep",
        ["50,Sul,1", "3, Sul,", "3,Sul,2"],
    ),
    (
        "produtos",
        27,
        "all",
        1,
        ",".join(PRODUCTS.columns),
        ["1,Livros,", "50,,Lar", "99,Casa,Lar"],
    ),
]

_ITEM = {"id_venda": 1, "id_produto": LONG_MAX, "quantidade": 2}
_RAW_PRICES = [1, 61.75, -0.5, 1e3, "61,75", " 5 ", "1.500,00", "N/D", "", "1e3", None]
_RAW_PRICES += [1e30, 10**45, True, [1]]
_ORDER = {
    "pedido": 'P"1\n😀',
    "data_venda": "2026-03-08 02:30:00",
    "canal": " app ",
    "cliente": {"id_cliente": 3, "entrega": {"cidade": "São Tal"}},
    "itens": [
        *[{**_ITEM, "valor_unit": price} for price in _RAW_PRICES],
        _ITEM,
        {},
        None,
    ],
    "unknown": [{"pedido": "other"}],
}
PAYLOADS = [
    json.dumps(_ORDER),
    json.dumps(_ORDER, indent=2, ensure_ascii=False, sort_keys=True),
]
PAYLOADS += [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"pedido": "P2"}]',
    PAYLOADS[0][:-1],
]
PAYLOADS += [
    "{}",
    " {} ",
    "{} {}",
    "{},{}",
    "{}]",
    "{'pedido': 'P3'}",
    '{"Pedido": "P4"}',
]
PAYLOADS += [
    '{"itens": [], "cliente": null}',
    '{"itens": null, "data_venda": "21/07/2026"}',
]
PAYLOADS += [json.dumps({"itens": [_ITEM] * 300, "cliente": {"entrega": {}}})]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _build_landing_lines() -> list[tuple]:
    rows = []
    for table, day, name, delay_days, header, lines in LANDING_FILES:
        partition_date = date(2026, 7, day)
        arrival_time = datetime(2026, 7, day, 2) + timedelta(days=delay_days)
        file_metadata = (
            f"{table}/dt={partition_date}/{name}.csv",
            table,
            partition_date,
            arrival_time,
            header,
        )
        rows += [(*file_metadata, line) for line in lines]
    return [(row_id, *row) for row_id, row in enumerate(rows, start=-5)]


def _generate_tables(rng: Random) -> dict[str, list[tuple]]:
    def sample_rows(count: int, *pools: list) -> list[tuple]:
        return [tuple(map(rng.choice, pools)) for _ in range(count)]

    def add_row_ids(rows: list[tuple]) -> list[tuple]:
        return [(row_id, *row) for row_id, row in enumerate(rows)]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 4)

    def simulate_ingestion(rows: list[tuple]) -> list[tuple]:
        metadata_rows = sample_rows(
            len(rows),
            LOAD_TIMES,
            ["a.csv", "b.csv", ""],
            ["1", " +2 ", "10", "x", "1.5"],
        )
        return add_duplicates(
            [
                (*row, *metadata, metadata[0].date())
                for row, metadata in zip(rows, metadata_rows)
            ]
        )

    sale_pools = (
        SALE_IDS,
        CUSTOMER_IDS,
        PRODUCT_IDS,
        QUANTITIES,
        PRICES,
        SALE_TIMES,
        TEXTS,
    )
    referenced_sale_ids = [None, 999, *SALE_IDS[:60]]
    received_times = [
        datetime(2026, 7, 27) + timedelta(hours=3 * n) for n in range(len(PAYLOADS))
    ]
    tags = ["publico", "publico", "interno", "pii", "PII"]
    return {
        "vendas": simulate_ingestion(sample_rows(600, *sale_pools)),
        "clientes": simulate_ingestion(
            sample_rows(30, [LONG_MAX, *range(11), 90], TEXTS, TEXTS)
        ),
        "produtos": simulate_ingestion(
            sample_rows(20, [*range(8), 70], TEXTS[:5], TEXTS)
        ),
        "clientes_pii": add_row_ids(
            sample_rows(60, TEXTS, TEXTS, NUMBER_STRINGS, EMAILS, NUMBER_STRINGS, TEXTS)
        )[2:],
        "correcoes": add_duplicates(
            sample_rows(40, [*SALE_IDS, *range(300, 360)], *sale_pools[1:], LOAD_TIMES)
        ),
        "exclusoes": add_row_ids(
            sample_rows(15, [*[None] * 9, 1, 2, 999], referenced_sale_ids, LOAD_TIMES)
        ),
        "devolucoes": add_duplicates(
            add_row_ids(
                sample_rows(80, referenced_sale_ids, [1], PRICES, SALE_TIMES, REASONS)
            )
        ),
        "campanhas": add_row_ids(
            sample_rows(40, TEXTS, SALE_TIMES, [None, datetime.max, *SALE_TIMES])
        ),
        "controle_carga": [
            ("vendas", _BOUNDARY_TIMES[2]),
            ("vendas", None),
            ("vendas", _BOUNDARY_TIMES[0]),
            ("Vendas", _BOUNDARY_TIMES[3]),
            ("clientes", _BOUNDARY_TIMES[1]),
            ("produtos", None),
        ],
        "permissoes": sample_rows(
            50, ["a", "A", "b", "c"], [*TEXTS[1:], "*", "*"], tags
        ),
        "landing_csv": _build_landing_lines(),
        "landing_json": add_duplicates(
            add_row_ids(list(zip(received_times, PAYLOADS))) * 2
        ),
    }


def write_dataset(folder: Path, seed: int = 1, max_rows: int | None = None) -> str:
    """Write every table of a dataset into ``folder`` and return its path."""
    for name, rows in _generate_tables(Random(seed)).items():
        fields = [field.split() for field in SCHEMAS[name].split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows[:max_rows]]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
