"""Small random tables covering edge cases that are rare in real data.

All data is synthetic, including the deliberately corrupted download files. It covers nulls, NaN and
infinities, empty and quoted strings, constant genes and drugs, duplicates, and skew on one sample ID.
"""

import random
from datetime import timedelta
from math import inf, nan
from pathlib import Path

from screenforge.functions.values import COPY_RATIO_EDGES
from screenforge.schemas import DOWNLOAD_KINDS, METRICS, REQUIRED_COLUMNS
from tests.support import DEFAULT_TIMESTAMP, write_tables

DATASETS = [
    ("untested", -3),
    ("o'brien µ", 7),
    ("a_split_1", 2),
    ("007", 5),
    ("a", 9),
    ("idle", 11),
]
SOURCE_DATASETS = ["o'brien µ", "a_split_1", "007", "a", "withdrawn"]
SAMPLES = [-4, 0, 2, 10, 2**40, *range(100, 135), *[7] * 20]
DRUGS = [
    None,
    "",
    "d",
    "D",
    "d ",
    'say "d"',
    "tab\td",
    "#d",
    "é",
    "\U0001f48a",
    "\uffee",
    "flat",
]
NAMES = [" Name", "name ", "NAME", "Näme", "nÄme"]
GENES = [None, 0, -5, 2**33, *range(1, 13)]
CONSTANT_GENE = 12


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return DEFAULT_TIMESTAMP + timedelta(days=170, hours=6 * rng.randrange(100))

    def maybe_corrupt(value: float):
        return choice([*[None, nan] * 15, inf, -inf]) if rng.random() < 0.06 else value

    def make_experiment_row():
        drug = choice(DRUGS)
        key = (
            choice(SAMPLES),
            choice(SOURCE_DATASETS),
            drug,
            choice([None, 0, 24, 72]),
            choice([None, "", "s"]),
        )
        metric = choice([*METRICS, *["auc"] * 9, "AUC", None])
        return (
            *key,
            metric,
            maybe_corrupt(0.25 if drug == "flat" else rng.random()),
            choice([None, random_timestamp()]),
        )

    def make_omics_row(generate_value):
        sample, gene = choice(SAMPLES), choice(GENES)
        dataset = choice([*SOURCE_DATASETS[sample % 4 :], "untested"])
        return (
            sample,
            dataset,
            gene,
            maybe_corrupt(1.5 if gene == CONSTANT_GENE else generate_value()),
            random_timestamp(),
        )

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 20)

    experiments = [(*make_experiment_row(), random_timestamp()) for _ in range(4000)]
    experiments.append(
        (900, "idle", "d", 1, "s", "other", 1.0, None, random_timestamp())
    )
    boundary_rows = [
        (500, "a", gene, edge, random_timestamp())
        for gene, edge in enumerate(COPY_RATIO_EDGES)
    ]
    failed_reading_rows = [
        (501, "007", 1, nan, random_timestamp()),
        (501, "a", 1, 1.0, random_timestamp()),
        (502, "a", 0, 2.0, random_timestamp()),
    ]
    return {
        "datasets": list(DATASETS),
        "genes": [
            (
                choice(GENES[1:]),
                dataset,
                position,
                choice([None, "", "G", "G", "g", 'G"1', "G\t2", "G\r\n3"]),
                choice([None, f"E{position}", f"E{position}"]),
                choice(["ensembl_gene", "ensembl_gene", "Ensembl_Gene", "alias", None]),
            )
            for dataset in ("untested", "a", "withdrawn")
            for position in rng.sample(range(100), 50)
        ],
        "experiments": with_duplicates(experiments),
        "transcriptomics": failed_reading_rows
        + with_duplicates(
            [make_omics_row(lambda: rng.gauss(8, 2)) for _ in range(12000)]
        ),
        "copy_number": failed_reading_rows
        + boundary_rows
        + [make_omics_row(lambda: rng.uniform(-0.2, 2.3)) for _ in range(3000)],
        "mutations": [
            (
                choice(SAMPLES),
                choice(SOURCE_DATASETS),
                choice(GENES),
                choice([None, "", "c.1A>G", "c.1a>g", " x"]),
                random_timestamp(),
            )
            for _ in range(900)
        ],
        "drugs": [
            (
                choice([*DRUGS, *"klmnopqrstuvw"]),
                choice([*SOURCE_DATASETS, "untested"]),
                choice([None, "", " ", choice(NAMES) + str(rng.randrange(30))]),
                (
                    choice([None, "", "C\\C#N" + "C" * rng.randrange(30), "name1"])
                    if rng.random() < 0.6
                    else None
                ),
            )
            for _ in range(80)
        ],
        "download_files": _generate_downloads(rng, random_timestamp),
    }


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    return write_tables(data_dir, **generate_edge_case_tables(seed))


def _generate_downloads(rng: random.Random, random_timestamp) -> list[tuple]:
    choice = rng.choice
    valid_values = {
        "sample_id": ["7", "100", "101.0", "1.02e2", "-4.9", "600"],
        "entrez_id": ["0", "1", "2.0", "3", "4"],
        "time_h": ["24", "24.5", "0"],
        "reading": ["0.5", "-1.25", "3E-2", "7"],
        "metric": ["auc", "dss", "AUC"],
        "study": ["s"],
    }
    text_values = ["d", " d ", '"a,\tb"', '"say ""d"""', 'in"side', "C\\C#N", "β"]
    invalid_values = [
        "",
        "NA",
        '"NaN"',
        '""',
        "72h",
        "+1",
        ".5",
        "1.",
        " 1",
        "1e999",
        "1e30",
        "٣",
        '"open',
        '"a"b',
    ]

    def make_file_text(kind: str, separator: str) -> str | None:
        if rng.random() < 0.1:
            return choice([None, "", "\n", "<html>Not found</html>\n"])
        columns = [
            name for name in REQUIRED_COLUMNS.get(kind, ["x"]) if rng.random() > 0.04
        ]
        columns += rng.sample(
            ["chem_name", "note", "reading", "sample_id"], rng.randrange(3)
        )
        rng.shuffle(columns)
        header = separator.join(choice([name, f'"{name}"']) for name in columns)
        lines = [choice(["", "\N{BYTE ORDER MARK}"]) + header]
        for _ in range(rng.randrange(15)):
            fields = [
                choice(
                    invalid_values
                    if rng.random() < 0.08
                    else valid_values.get(name, text_values)
                )
                for name in columns
            ]
            line = separator.join(fields)
            lines.append(
                choice(["", header, line + separator, line[:3]])
                if rng.random() < 0.1
                else line
            )
        line_ending = choice(["\n", "\r\n"])
        return line_ending.join(lines) + choice(["", line_ending])

    files = []
    for _ in range(120):
        kind, file_name = choice([*DOWNLOAD_KINDS, "experiments", "notes", ""]), choice(
            ["a.csv", "b.tsv", "c.TSV"]
        )
        files.append(
            (
                choice(SOURCE_DATASETS),
                kind,
                file_name,
                make_file_text(kind, "\t" if file_name == "b.tsv" else ","),
            )
        )
    files += rng.sample(files, 15)
    return [
        (file_id - 3, *file, random_timestamp()) for file_id, file in enumerate(files)
    ]
