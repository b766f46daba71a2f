"""Edge-case test tables. All rows, including the malformed CSV lines, are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from itertools import product

import numpy as np

from holdfast.sources.schemas import DATASET_PREFIXES
from tests.support import write_rows

START = datetime(2025, 6, 2, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)

TITLES = [
    None,
    "",
    " ",
    "NA",
    "null",
    "Sleep",
    "sleep",
    " Sleep ",
    "Sleep apnea",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE} diet",
    "\N{GREEN SALAD} DIET",
    "Plan `B` v2.0",
    "blood",
]
DESCRIPTIONS = [
    None,
    "",
    "apnea",
    "pressure, and heart",
    "blood  pressure",
    "dieting, 2diet and diet2",
    "stress_test \N{MICRO SIGN}glucose\N{MICRO SIGN}",
    "\N{LATIN SMALL LETTER LONG S}tress \N{KELVIN SIGN}ale",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}nsulin",
    'HbA1c, "good" fats\\ and \\"kale\\"',
    "exercise\nand cardio\r\nand\rstrength\n",
    '"',
    "fiber " * 3_000 + "hypertension",
]
CODES = [None, "", "E11.9", "e11.9", "E11_9", " I10", "I10", "Z71.3", "NULL"]
WORDS = [
    "sleep",
    "apnea",
    "diet",
    "heart",
    "blood",
    "pressure",
    "kale",
    "fiber",
    "hba1c",
    "caf",
]

# Synthetic CSV values by field type. The first of each is valid; many are deliberately malformed.
CSV_FIELDS = {
    "id": [
        "7",
        "007",
        '"8"',
        "NA",
        "",
        "9223372036854775807",
        "9223372036854775808",
        "-1",
        " 7",
    ],
    "text": [
        "a",
        '"a,b"',
        '"say ""hi"""',
        'in"side',
        '"NULL"',
        '""',
        '"open',
        '"a"b',
        " NA",
    ],
    "day": [
        "2024-02-29",
        "2025-02-29",
        "2025-6-2",
        "0000-01-01",
        "1582-10-10",
        "N/A",
        "2025",
    ],
    "time": [
        "2025-06-02 00:00:00",
        "2025-06-02 23:59:59.999999",
        '"2025-09-28 02:50:00.5"',
        "2025-06-02 24:00:00",
        "2025-06-02 10:00:60",
        "2025-06-02T10:00:00",
        "2025-06-02 10:00:00.",
        "2025-06-02 10:00:00.1234567",
        "2025-06-31 10:00:00",
        "NaN",
    ],
    "flag": ["0", "1", "2", "01", "null"],
}
CSV_LAYOUTS = {
    "web_visits": ["id", "text", "text", "text", "time"],
    "app_usage": ["id", "text", "time"],
    "claims": ["id", "text", "day"],
    "churn_labels": ["id", "day", "flag", "flag"],
    "unheard_of": ["id"],
}


def write_edge_case_tables(output_dir):
    """Write an edge-case version of every input table to `output_dir`."""
    rng = random.Random(7)
    for prefix, first_member in zip(DATASET_PREFIXES.values(), (1, 38)):
        members = [*range(first_member, first_member + 40), 2**63 - first_member]
        for name, rows in _generate_dataset(
            rng, members, unusual=f"only in {prefix}"
        ).items():
            write_rows(output_dir, name, rows, prefix)
    scores = [0.0, 0.25, 0.5, 0.5, 0.5, 0.7, 0.7, 0.7, 0.7, 0.7 + 1e-16, 1e-9, 1.0]
    labels = _generate_labels(rng, rng.sample(range(1_000), 100))
    scored_rows = [
        (member, rng.choice(scores), *flags, day) for member, day, *flags in labels
    ]
    write_rows(output_dir, "scored_members", scored_rows)
    write_rows(output_dir, "csv_lines", _generate_csv_lines(rng))
    vectors = np.random.default_rng(7).normal(size=(len(WORDS), 384)).astype("float32")
    vectors[WORDS.index("apnea")] = -vectors[WORDS.index("sleep")]
    write_rows(output_dir, "word_vectors", zip(WORDS, vectors.tolist()))


def _generate_dataset(rng, members, unusual):
    heavy_id, periodic_id, null_ts_id, label_only_id, unlabelled_id = members[:5]
    active_ids = [
        m for m in members if m not in (periodic_id, null_ts_id, label_only_id)
    ]

    def sample_member():
        return heavy_id if rng.random() < 0.33 else rng.choice([None, *active_ids])

    def sample_time():
        if rng.random() < 0.1:
            return None
        days = rng.choice([-400, -1, 0, 1, 2, 7, 8, 14, 21, 49, 55, 56, 400])
        offset = timedelta(minutes=rng.choice([0, 0, 30, 60, 61]))
        return START + timedelta(days=days) + offset + rng.choice([-1, 0, 0, 1]) * TICK

    def make_visit(member, time):
        return (
            member,
            "/page",
            rng.choice([*TITLES, unusual]),
            rng.choice(DESCRIPTIONS),
            time,
        )

    def make_claim(time):
        return sample_member(), rng.choice([*CODES, unusual]), time and time.date()

    edge_cases = [(periodic_id, START + timedelta(hours=13 * i)) for i in range(14)]
    edge_cases += [(null_ts_id, None)] * 13 + [(heavy_id, START)] * 40
    visits = [make_visit(sample_member(), sample_time()) for _ in range(450)] + [
        make_visit(*row) for row in edge_cases
    ]
    usage = [
        (sample_member(), rng.choice(["session", "Session", None]), sample_time())
        for _ in range(300)
    ]
    usage += [(member, "session", time) for member, time in edge_cases]
    claims = [make_claim(sample_time()) for _ in range(200)]
    return {
        "web_visits": [*visits, *visits[:20], (None,) * 5, (None,) * 5],
        "app_usage": [*usage, *usage[:20], (None,) * 3],
        "claims": [*claims, *claims[:20], (None, "nobody's", None)],
        "churn_labels": _generate_labels(
            rng, [m for m in members if m != unlabelled_id]
        ),
    }


def _generate_labels(rng, members):
    dates = [None, date(2020, 1, 1), date(2024, 12, 31), date(2025, 8, 1)]
    return [
        (m, rng.choice(dates), rng.choice([0, 0, 1]), rng.choice([0, 1]))
        for m in members
    ]


def _generate_csv_lines(rng):
    rows = [
        ("delivery_000009/train/claims.csv", 1, "member_id,icd_code,diagnosis_date")
    ]
    prefixes = ["train/", "test/test_"]
    for delivery, prefix, (table, layout) in product(
        (1, 2, 3), prefixes, CSV_LAYOUTS.items()
    ):
        valid_fields = [CSV_FIELDS[field_type][0] for field_type in layout]
        records = [
            [*valid_fields[:position], variant, *valid_fields[position + 1 :]]
            for position, field_type in enumerate(layout)
            for variant in CSV_FIELDS[field_type]
        ]
        records += [
            [""],
            valid_fields[:-1],
            [*valid_fields, ""],
            layout,
            [""] * len(layout),
        ]
        rng.shuffle(records)
        path = f"delivery_{delivery:06}/{prefix}{table}.csv"
        rows += [
            (path, n, ",".join(fields))
            for n, fields in enumerate([layout, *records], 1)
        ]
    rng.shuffle(rows)
    return rows
