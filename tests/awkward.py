"""Small input tables covering edge cases: nulls, ties, duplicates, gaps and malformed text.

All names and defects are synthetic. Values are sampled from short lists with a fixed seed, so key
collisions and ties occur far more often than in real reports.
"""

import datetime
import random

from reportlake.layouts import DEPOSITS_LAYOUT, LOANS_LAYOUT
from reportlake.sources.delimited import HEADER
from tests.support import NOON, as_sheet_rows, report_grid, xml_workbook

NAMES = [
    *["Alfa", "Beta", "Gamma", "Ñandú", "Épsilon"] * 5,
    *[
        "alfa",
        " ALFA (1)",
        "Alfas",
        "Nandu",
        'Caja "Sol" | Luna',
        "Dos\nLíneas",
        "a\r\nb",
    ],
    *["Beta\u00a0", "\U0001d504lfa", "Ａlfa", "- - -", "...", "", None],
]
MEASURES = [
    *["1.0", "2.0", "3.0", "8.0", "10.0", "11.0", "50.0", "100.0", "33.3333", "250.005"]
    * 8,
    *[
        "- - -",
        " - - - ",
        "5- - -",
        "- - - -",
        "---",
        "0",
        "-1.005",
        " 12 ",
        "5e-05",
        "1.5E2",
    ],
    *[
        "99999999.99",
        "99999999.995",
        "1e30",
        "1,234.5",
        "nan",
        "5%",
        "1_000",
        "",
        ".5",
        None,
    ],
    *[
        "-1,234,567.8 (p)",
        "12,34.5",
        "1,234",
        "12,5",
        " 7,25 % ",
        "1(p)(p)",
        "- - -(p)",
        "1.5,0",
    ],
]
ENTITY_TYPES = [*["BANCOS", "CAJAS"] * 6, "bancos", "BANCOS ", "Crédito", "", None]
EDGE_CASE_PERIOD_LABELS = [
    "31/12/2021",
    "01/02/2022",
    "31/06/2023",
    "dic-22 (p)",
    " 44561.0",
    "44561",
    "",
    None,
]
ARRIVAL_TIMES = [
    datetime.datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime.datetime(2023, 1, 1),
    datetime.datetime(2023, 3, 26, 2, 30),
    datetime.datetime(2024, 1, 1),
    datetime.datetime(2025, 6, 1),
]
MONTH_ENDS = [44561 + round(30.4 * month) - 3 for month in range(20) if month != 9]


def _generate_landed_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for report_id in rng.sample(range(1, 130), 110):
        market_id, received_at = rng.choice([1, 1, 2, 99]), rng.choice(ARRIVAL_TIMES)
        period_labels = [f"{serial}.0" for serial in rng.sample(MONTH_ENDS, 2)] * 6
        period_labels.append(rng.choice(EDGE_CASE_PERIOD_LABELS))
        report_rows = [
            (
                report_id,
                row_no,
                market_id,
                rng.choice([received_at] * 20 + ARRIVAL_TIMES),
                rng.choice(NAMES),
                *rng.choices(MEASURES, k=3),
                rng.choice(period_labels),
                rng.choice(ENTITY_TYPES),
            )
            for row_no in range(rng.randint(1, 12))
        ]
        rows += report_rows
        for copy_id in range(1, rng.choice([1, 1, 1, 2, 3])):
            rows += [(report_id + 1000 * copy_id, *row[1:]) for row in report_rows]
    rows.append((500, 0, 1, NOON, "Never typed", "1.0", "2.0", "3.0", "44561.0", None))
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _generate_sheet(rng: random.Random, workbook: str, sheet: str) -> list[tuple]:
    def generate_cells() -> list:
        name = rng.choice([*NAMES, *["TOTAL CAJAS", "TOTAL GENERAL", "total", ""] * 3])
        measures = (
            rng.choices(MEASURES, k=14)
            if rng.random() < 0.7
            else [""] * 12 + ["note"] * 2
        )
        return ["", name, *measures][: rng.choice(widths)]

    widths = rng.choice([[14], [14], [13], [0, 2, 7, 13, 14, 16]])
    missing_rows = set(rng.sample(range(92), rng.choice([0, 0, 3, 12])))
    n_rows = rng.choice([3, 78, 79, 85, 92, 92, 92])
    return [
        (workbook, sheet, i, generate_cells())
        for i in range(n_rows)
        if i not in missing_rows
    ]


def _generate_sheet_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for sender_id in range(16):
        for sheet in rng.sample(["9648", "9649", "short", "9648 "], 3):
            rows += _generate_sheet(rng, f"sender{sender_id}/Ranking.XLS", sheet)
    wide_preamble_grid = [row[:13] for row in report_grid(DEPOSITS_LAYOUT)]
    wide_preamble_grid[0].append("")
    return rows + as_sheet_rows("preamble/Ranking.XLS", "9648", wide_preamble_grid)


def _generate_lines(rng: random.Random) -> list[tuple]:
    names = [
        "Alfa",
        "Ñandú",
        '"Caja ""Sol"" | Luna"',
        'El "Once"',
        ' "x"',
        '""',
        "",
        "#1",
        "a\\",
    ]
    malformed_lines = [
        *[
            "",
            "   ",
            HEADER,
            "Alfa",
            "Alfa|1.0",
            "|||||",
            "||||||",
            '"',
            'Alfa|"',
            '"open|1.0|2.0',
        ],
        *[
            '"open""',
            'end"|1.0|2.0|3.0|44561.0|X',
            'a|1|2|3|44561.0|X|"open',
            "a\rb|1|2|3|4|5",
        ],
        *["\t", " \t ", "\t|1.0", "\0"],
        "Alfa|1.0|2.0|3.0|44561.0|X" + "|more" * 25_000,
        '"' + 'long ""note"" ' * 5_000 + '"|1.0|2.0|3.0|44561.0|X',
    ]

    def generate_valid_line() -> str:
        fields = [
            rng.choice(names),
            *rng.choices(MEASURES, k=3),
            "44561.0",
            rng.choice(ENTITY_TYPES),
        ]
        return "|".join(field or "" for field in fields)

    paths = [
        "a/colocaciones.csv",
        "b/old_colocaciones.csv",
        "a/depositos.csv",
        "a/otros.csv",
    ]
    paths += ["a/old_depositos.csv", "b/depositos.csv", "depositos.csv"]
    rows = [(path, 0, NOON, HEADER) for path in ("c/depositos.csv", "colocaciones.csv")]
    for path, first_line in zip(
        paths, [HEADER, "", generate_valid_line(), *[HEADER] * 4]
    ):
        body = [generate_valid_line() for _ in range(40)] + malformed_lines
        rng.shuffle(body)
        rows += [
            (path, line_no, NOON, line)
            for line_no, line in enumerate([first_line, *body])
        ]
    return rows


def _generate_workbooks() -> list[tuple]:
    deposits = report_grid(DEPOSITS_LAYOUT)
    deposits[7][1], deposits[8][1], deposits[9][2] = ' Caja "Ñ" | a\r\nb ', "", "- - -"
    valid_workbook = xml_workbook({"Notas": [["x"]], "9648": deposits})
    contents = {
        "a/RankingDepositos.XLS": valid_workbook,
        "copy/RankingDepositos.XLS": valid_workbook,
        "padded/RankingDepositos.XLS": xml_workbook({"9648": [*deposits, [""] * 16]}),
        "shifted/RankingDepositos.XLS": xml_workbook({"9648": [[], *deposits]}),
        "cut/RankingDepositos.XLS": valid_workbook[:-20],
        "empty/RankingDepositos.XLS": b"",
        "swapped/RankingColocaciones.XLS": valid_workbook,
        "a/rankingdepositos.xls": valid_workbook,
        "a/RankingColocaciones.XLS": xml_workbook({"9649": report_grid(LOANS_LAYOUT)}),
        "short/RankingColocaciones.XLS": xml_workbook(
            {"9649": report_grid(LOANS_LAYOUT, 85)}
        ),
    }
    return [(path, NOON, content) for path, content in contents.items()]


def _generate_changes(rng: random.Random) -> list[tuple]:
    dates = [None, *(datetime.date(2022, month, 15) for month in range(1, 13))]
    names = [*NAMES, *(f"Old {i}" for i in range(30))]
    change_types = ["rename", "merger", "merger", "closure"]
    return [
        (
            change_id,
            rng.choice(change_types),
            *rng.choices(names, k=2),
            rng.choice(dates),
        )
        for change_id in rng.sample(range(500), 120)
    ]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "colocaciones": _generate_landed_rows(rng),
        "depositos": _generate_landed_rows(rng),
        "sheet_rows": _generate_sheet_rows(rng),
        "workload_lines": _generate_lines(rng),
        "workbook_files": _generate_workbooks(),
        "markets": [(1, "Norte", "Costa"), (2, "Norte", None), (3, "Silent", "Costa")],
        "institution_changes": _generate_changes(rng),
        "report_layouts": [
            (5, "9648", "depositos", 4, 74, 4, [2, 5, 8, 11]),
            (1, "short", "depositos", 2, 2, 12, [6, 2, None, 2]),
            (2, "short", "colocaciones", 3, 10, 5, [4]),
            (3, "short", "depositos", 2, 30, 0, [2]),
            (4, "short", "depositos", 2, 0, 2, []),
        ],
    }
