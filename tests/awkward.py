"""Small random test tables sampled from synthetic, deliberately malformed values.

The low cardinality makes ties, repeated values, nulls and duplicate records common.
"""

from datetime import date, datetime
from itertools import product
from random import Random

from mirante.plans.employment.ledger import SOURCE_HEADINGS
from tests.builders import (
    ACTIVITY_HEADER,
    BOM,
    CODE_LISTS,
    GUIDES_FILE_NAME,
    answer,
    movements,
    providers,
    sheet_rows,
)

NUMERIC_STRINGS = [
    "1500",
    "1500,00",
    " 1500.0 ",
    "1,005",
    ",5",
    "7,",
    "+3",
    "-2,5",
    "0",
    "20000",
    "150",
    "999999999999,99",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "-",
    "nan",
    "1.234,56",
    "1e3",
    "5\n",
    "\N{ARABIC-INDIC DIGIT ONE}",
    "12345678901234567890",
]
MONTHS = [year * 100 + month for year in (2022, 2023, 2024) for month in range(1, 13)][
    3:30
]
ACTIVITY_CODES = [
    "5510801",
    "5510801",
    "5590602",
    "111301",
    "0111301",
    "55108",
    "12345678",
    "",
    None,
]


def _sample_fields(rng: Random, options: dict[str, list]) -> dict:
    return {name: rng.choice(values) for name, values in options.items()}


def _movements(rng: Random) -> list[dict]:
    field_options = {
        "competenciamov": [*MONTHS, 202313, 2023, None],
        "uf": [52, 52, 52, 29, 99, None],
        "municipio": [
            520001,
            520001,
            520002,
            520004,
            290001,
            290002,
            290003,
            290004,
            None,
        ],
        "subclasse": ACTIVITY_CODES,
        "saldomovimentacao": [1, 1, 1, -1, -1, 0, 2, None],
        "cbo2002ocupacao": [513405, 513405, 1, 2, None],
        "tipomovimentacao": [10, 10, 20, 97, 31, 40, 11, None],
        "graudeinstrucao": [1, 9, 80, 12, None],
        "sexo": [1, 1, 3, 3, 2, None],
        "idade": ["0", "17", "17.5", "17,5", " 33 ", "64", "1000", "1001", "NA", None],
        "horascontratuais": ["-1", "0", "14", "39,5", "44,00", "49", "nan", None],
        "salario": NUMERIC_STRINGS * 3 + INVALID_NUMBERS,
    }
    records = [_sample_fields(rng, field_options) for _ in range(500)]
    records += records[:1] * 250
    file_names = [
        "MOV1.txt",
        "EXC/MOV2.txt",
        "MOV3.txt",
        "FOR1.txt",
        "FOR2.txt",
        "EXC1.txt",
        "EXC2.txt",
        "MOVMOV.txt",
    ]
    rows = []
    for name in [*file_names, "MOV.txt.bak", "mov.txt", "MOV_FOR.txt", "MOV/notes.txt"]:
        received_at = datetime(rng.choice([2023, 2024]), 1, rng.randint(3, 5))
        file_options = {
            "source_file": [f"in/{name}"],
            "received_at": [received_at],
            "competenciadec": [*MONTHS, 0],
        }
        rows += movements(
            *(
                rng.choice(records) | _sample_fields(rng, file_options)
                for _ in range(120)
            )
        )
    first_file_rows = rows[:120]
    rows += [
        {**row, "source_file": "again/MOV1.txt", "line_no": 500 - row["line_no"]}
        for row in first_file_rows
    ]
    rows += [
        {**row, "source_file": "almost/MOV1.txt", "racacor": row["sexo"], "sexo": None}
        for row in first_file_rows
    ]
    return rows


def _generate_providers(rng: Random) -> list[dict]:
    names = [
        "POUSADA ESTRELA DO SUL 123",
        "pousada estrela do sul",
        "Pousada Estrela do Sul II",
        "Pousada Estrela Sul",
    ]
    field_options = {
        "edition": [date(2023, month, 30) for month in (3, 6, 9, 12)],
        "member_name": ["MEIOS DE POUSO E DESCANSO.xlsx"] * 3
        + ["APOIO À PESCA OU AO MEI.xlsx.xlsx", GUIDES_FILE_NAME],
        "certificado": [*range(60), *[7] * 20, None, None],
        "nome_fantasia": [
            *names * 3,
            "olho d'água\xa012 E E EM",
            "24 HORAS 7B",
            "Da\tDA de-de",
            "ab",
            "-",
            "",
            None,
        ],
        "situacao_cadastral": ["Em Dia", "Em Dia", " EM DIA", "Vencido", None],
        "municipio": [
            *["Goiânia"] * 11,
            "GOIANIA ",
            "Goiana",
            "Bom Jesus",
            "Anhangüera",
            "Ur",
            "",
            None,
        ],
        "endereco": [
            'RUA A, Nº 1; "FUNDOS"\nTÉRREO',
            " av. b \\ km 7 ",
            "a\r\nb",
            "#1",
            '"',
            "",
            None,
        ],
        "telefone": [f"(00) 1234-00{number:02d}" for number in range(99)]
        + ["123", None] * 150,
        "email": ["A@um.example ", "a@um.example", "b@dois.example"] + ["-", None] * 40,
        "website": ["www.um.example", "", None],
    }
    return providers(*(_sample_fields(rng, field_options) for _ in range(240)))


def _generate_workbooks(rng: Random) -> list[tuple]:
    def sample_amounts(count: int) -> list:
        return rng.choices(NUMERIC_STRINGS * 2 + INVALID_NUMBERS, k=count)

    def generate_crosstab(labels: list, row_count: int) -> list[list]:
        header = [
            None,
            *rng.sample(
                ["202301", "202302", "202401", "202401", "2024", "Soma:", None], 4
            ),
        ]
        widths = rng.choices([0, 3, 5, 5, 6], k=row_count)
        return [header] + [
            [rng.choice(labels), *sample_amounts(5)][:width] for width in widths
        ]

    def generate_report_row() -> list:
        month_row = [rng.choice(["202301", "202401", "202413"])]
        taxpayers = rng.choice(["3", "07", "1.0", "9" * 19])
        detail_row = [
            rng.choice([*ACTIVITY_CODES, "202301"]),
            "Giro",
            *sample_amounts(1),
            taxpayers,
        ]
        return rng.choice(
            [
                month_row,
                month_row,
                ACTIVITY_HEADER,
                [],
                [None, "Soma:", "1"],
                detail_row[:2],
                *[detail_row] * 8,
            ]
        )

    municipalities = [
        "GOIANIA",
        "BOM JESUS",
        "ANHANGUERA",
        "Goiânia",
        "ESTADO DA BAHIA",
        "ESTADO DO ACRE",
        "Soma:",
        None,
    ]
    taxes = ["ICMS", "icms", "IPVA", "Ano-Mês", "A.B `c`", "Soma:", None]
    rows = []
    for workbook_no in range(1, 25):
        sheets = {
            "CNAE": [generate_report_row() for _ in range(rng.choice([0, 3, 30]))],
            "Município": generate_crosstab(municipalities, rng.choice([0, 12])),
            "Receita": generate_crosstab(taxes, rng.choice([0, 2, 4])),
        }
        rows += sheet_rows(
            workbook_no, sheets, f"office{workbook_no % 11}.xlsx", day=rng.randint(1, 2)
        )
    return [row for row in rows if rng.random() > 0.03]


def _generate_outline(rng: Random) -> list[dict]:
    subclasses = [
        "0111-3/01",
        "5510-8/01",
        "5510801",
        *(f"9999-9/{number:02d}" for number in range(20)),
    ]
    field_options = {
        "secao": ["A", "I", *[None] * 6],
        "divisao": ["01", "55", *[None] * 6],
        "grupo": ["01.1", "55.1", *[None] * 6],
        "classe": ["01.11-3", "55.10-8", *[None] * 6],
        "subclasse": [*subclasses, *[None] * 40],
        "denominacao": ["ÁGUA e SAL", "HOTÉIS", "arroz", "(OUTROS)", "", None, None],
    }
    return [
        {"row_no": row_no, **_sample_fields(rng, field_options)}
        for row_no in range(2, 300, 2)
    ]


def _generate_responses(rng: Random) -> list[dict]:
    element_options = {
        "month": [
            *map(str, MONTHS[6:14]),
            "201501",
            "202406",
            "202407",
            "202313",
            None,
        ],
        "variable": ["11623", "11623", "11624", "11624", "1", None],
        "name": [
            "PMS - Taxa mês/mesmo mês (M/M-12)",
            "PMS - Taxa mês/mês (M/M-1)",
            None,
        ],
        "value": ["1.5", "1.50", "-2", "0", "30.125", "-100", "...", "X", None],
    }
    bodies = [
        None,
        "[]",
        '{"erro": "tente depois"}',
        "Consulta recusada",
        answer({})[:-9],
        answer({}) + "!",
        answer(),
    ]
    territories = [("Brasil", ["1"])] * 6 + [
        ("Unidade da Federação", ["52", "52", "29", None])
    ] * 18
    for first_key, (territory, territory_codes) in enumerate(territories):
        elements = (
            _sample_fields(rng, {**element_options, "place": territory_codes})
            for _ in range(30)
        )
        bodies.append(answer(*elements, territory=territory, first_key=first_key))
    request_options = {
        "fetched_at": [datetime(2024, 8, day) for day in range(1, 5)],
        "table_code": [8694] * 9 + [7001],
        "territorial_level": [1, 3] * 5 + [2],
    }
    return [
        {"response_id": index, "body": body, **_sample_fields(rng, request_options)}
        for index, body in enumerate(bodies)
    ]


def _generate_indicators(rng: Random) -> list[tuple]:
    municipality_codes = [5200011, 5200022, 5200044, 5200055, 1100011, 9999999, None]
    categories = {"Água": "A", "Luz": "A", "Via": None}
    values = ["0,5", "0.25", "0,1", "0,9", "1", "n/d", None]
    return [
        (
            area,
            None,
            variable,
            rng.choice(values),
            year,
            municipality_codes[area % 7],
            categories[variable],
        )
        for area, year, variable in product(range(20), (2010, 2022), categories)
        for _ in range(rng.choice([0, 1, 1, 3]))
    ]


def _generate_deliveries(rng: Random) -> list[tuple]:
    def generate_csv() -> bytes:
        header = rng.sample(
            [*SOURCE_HEADINGS.values(), "seção"], rng.choice([22, 23, 23, 23])
        )
        fields = ["1", "-1", "52", "007", "", "NA", "nan", "?", " x ", "99999999999"]
        widths = rng.choices([0, 5, 23, 23, 25], k=rng.randint(0, 6))
        lines = [
            ";".join(header),
            *(";".join(rng.choices(fields, k=width)) for width in widths),
        ]
        return (rng.choice(["", BOM]) + rng.choice(["\n", "\r\n"]).join(lines)).encode()

    contents = [b"", b"\n", *(generate_csv() for _ in range(12))]
    file_names = [
        "MOV.txt",
        "FOR (2).txt",
        "EXC.txt",
        "1EXC.txt",
        "MOVEXC.txt",
        "MOV.bak",
    ]
    return [
        (
            f"employment/{folder}/{name}",
            datetime(2024, 1, rng.randint(1, 3)),
            rng.choice(contents),
        )
        for folder, name in product(["a+b", "revisão 100%", "FOR/2024"], file_names)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    extra_municipalities = [
        (1100011, 110001, "Goiânia", "Centro"),
        (5200055, 520005, "Uru", None),
    ]
    tables = {
        "job_movements": _movements(rng),
        "provider_rows": _generate_providers(rng),
        "revenue_sheet_rows": _generate_workbooks(rng),
        "activity_outline": _generate_outline(rng),
        "survey_responses": _generate_responses(rng),
        "wellbeing_indicators": _generate_indicators(rng),
        "landing_files": _generate_deliveries(rng),
        "municipalities": CODE_LISTS["municipalities"] + extra_municipalities,
        "tourism_activities": [
            *CODE_LISTS["tourism_activities"],
            (4, "5590602", "Lazer", None),
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
