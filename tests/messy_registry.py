"""Generate a small test data directory of synthetic malformed and edge-case rows."""

import random
from datetime import datetime, timedelta

from tests.helpers import add_parquet_file, with_row_ids
from trialsift.registry import FIELDS, HEADER_LINE
from trialsift.sources.tables import SCHEMAS

LINE_ITEM_SCHEMA = (
    "l_orderkey bigint, l_linenumber int, l_quantity double, l_extendedprice double,"
    " l_discount double, l_tax double"
)

CODES = [
    *[
        ("study_type", code)
        for code in ("INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS")
    ],
    *[
        ("study_status", code)
        for code in ("COMPLETED", "RECRUITING", "WITHHELD", "UNKNOWN")
    ],
    *[("funder_type", code) for code in ("OTHER", "INDUSTRY", "UNKNOWN")],
]
TERMS = [
    *[
        ("sugar", "Diabetes"),
        ("sugar", "diabetes"),
        ("sugar", "Diabetes"),
        ("both", "Diabetes"),
    ],
    *[
        ("both", "Obesity"),
        ("signs", "2%"),
        ("signs", "(a+)"),
        ("signs", "_"),
        ("wide", "贫"),
    ],
    *[
        ("none", "Nothing"),
        ("sugar", ""),
        ("sugar", None),
        (None, "Pain"),
        ("", "Pain"),
    ],
]
DATES = [
    *[
        "2015-03-09",
        "09/03/2015",
        "2020-01-31",
        "2020-02-29",
        "31/12/2018",
        "2011 / 6 / 30",
    ],
    *[
        "9.3.2019",
        "2015-03-09T10:11:12",
        "1901-1-1",
        "9999-12-31",
        "002013-007-019",
        "-2011-8-6",
    ],
    *[
        "2015-03",
        "2015/3",
        "2015-13",
        "03/2015",
        "2015",
        "05/13/2019",
        "9/3/15",
        "20150309",
    ],
    *[
        "March 9, 2015",
        "1900-01-01",
        "2015-02-30",
        "20150301-03-01",
        "9" * 40 + "-1-1",
        "0-0-0",
    ],
    *[
        "２０１９-０４-１２",
        "1999年5月31日",
        "2016-5-" + "8" * 30,
        "2017-01-05\n",
        "",
        " ",
        None,
    ],
]
CONDITIONS = [
    *[
        "Diabetes",
        "Diabetes",
        "type 2 diabetes",
        "DIABETES",
        "Prediabetes",
        "Obesity",
        " Obesity ",
    ],
    *[
        "obesity",
        "\tObesity",
        "Low  Back Pain",
        "low back\tpain",
        "Pain, Postoperative",
        "",
        " ",
    ],
    *["Anémie", "ANÉMIE", "贫血", "Burn 2%", "x(a+)", "😀", "～", "Asthma ", "Cancer"],
]
BLANKS = [None, "", " "]


def random_record(rng):
    def random_category(*common_values):
        noise_value = rng.choice(
            [f"stray {rng.randrange(6)}", "OTHER", "UNKNOWN", *BLANKS]
        )
        return noise_value if rng.random() < 0.25 else rng.choice(common_values)

    conditions = rng.choices(CONDITIONS, k=rng.choice([1, 1, 1, 2, 3]))
    if rng.random() < 0.4:
        rare_id = rng.randrange(90)
        conditions = [f"rare {rare_id}", f"rare {rare_id + 1}"]
    return {
        "nct_number": rng.choice(
            [*BLANKS, *["NCT1"] * 5, *[f"NCT{rng.randrange(300)}"] * 9]
        ),
        "study_title": rng.choice(
            [*BLANKS, "Plain", "A, b", 'The "X" study', "a\\b", "null"]
        ),
        "acronym": rng.choice([*BLANKS, "3D", "NaN", "Infinity", "1e400", "7"]),
        "study_status": random_category(
            "COMPLETED", "COMPLETED", "COMPLETED ", "RECRUITING"
        ),
        "conditions": rng.choice([None, *["|".join(conditions)] * 12]),
        "sponsor": rng.choice(
            [*BLANKS, *["Big"] * 4, "big", f"Small {rng.randrange(60)}"]
        ),
        "collaborators": rng.choice(
            [*BLANKS, "|", "Big| Big", f"P{rng.randrange(14)}|Big"]
        ),
        "enrollment": rng.choice(
            [
                *BLANKS,
                "1,200",
                " 45 ",
                "120.0",
                "-1",
                "+7",
                "1.5E+3",
                ".5",
                "5.",
                "9999999999",
            ]
            + ["about 60", "20-31", "1,2"]
            + ["８０", "12\n", *[str(rng.randrange(10 ** rng.randrange(1, 10)))] * 14]
        ),
        "funder_type": random_category("OTHER", "INDUSTRY"),
        "study_type": random_category("INTERVENTIONAL", "OBSERVATIONAL"),
        "start_date": rng.choice(DATES + DATES[:8] * 3),
        "completion_date": rng.choice(DATES + DATES[:8] * 3),
    }


def random_updates(rng, n_updates):
    """Generate updates with late arrivals, null or tied timestamps, and duplicates."""
    updates = []
    for update_id in rng.sample(range(10 * n_updates), n_updates):
        event_time = datetime(2025, 3, 7) + timedelta(hours=12 * rng.randrange(8))
        delay = timedelta(
            days=rng.choice([0, 1, 1, 30]), microseconds=rng.choice([0, 1])
        )
        timestamps = {
            "updated_at": rng.choice([event_time, event_time, event_time, None]),
            "received_at": event_time + delay,
        }
        updates.append({"update_id": update_id, **timestamps, **random_record(rng)})
    updates += rng.choices(updates, k=n_updates // 5) + updates[:1] * (n_updates // 2)
    rng.shuffle(updates)
    return updates


def export_lines(rng):
    def format_field(value):
        skip_quoting = not any(char in (value or "") for char in ',"\n') and value != ""
        return (value or "") if skip_quoting else '"' + value.replace('"', '""') + '"'

    def make_lines(n_records):
        records = [{**random_record(rng), "acronym": "7"} for _ in range(n_records)]
        for record in records[::9]:
            record["study_title"] = "Broken,\n\nin three"
        csv_rows = [
            ",".join(format_field(record[name]) for name in FIELDS)
            for record in records
        ]
        csv_rows = [csv_row for csv_row in csv_rows if '\n"' not in csv_row]
        return "\n".join(
            [*csv_rows, "", "  ", ",,,", HEADER_LINE, "a" + ",b" * 14]
        ).split("\n")

    files = {
        1: [HEADER_LINE, *make_lines(250)],
        2: ["", HEADER_LINE, *make_lines(20)],
        3: make_lines(5),
        4: [HEADER_LINE],
        5: [HEADER_LINE.replace(",", ";"), "a;b"],
    }
    rows = [
        (file_id, 10 * index, line)
        for file_id, lines in files.items()
        for index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def write_messy(data_dir, seed=1):
    rng = random.Random(seed)
    records = [random_record(rng) for _ in range(600)]
    records += rng.choices(records, k=40) + [{}, {}]
    line_items = [
        (n, n % 7, None, n * 1.5, 0.1 if n == 3 else None, -n) for n in range(9)
    ]
    tables = {
        "trial_records": with_row_ids(records),
        "trial_updates": random_updates(rng, 300),
        "export_lines": export_lines(rng),
        "registry_codes": CODES + CODES[:1],
        "topic_terms": TERMS,
        "record_sources": [(row_id, row_id % 3, -row_id) for row_id in range(5, 700)],
    }
    for name, rows in tables.items():
        add_parquet_file(data_dir, name, rows[::2])
        add_parquet_file(data_dir, name, rows[1::2])
    add_parquet_file(data_dir, "lineitem", line_items, LINE_ITEM_SCHEMA)


def write_empty(data_dir):
    for name in SCHEMAS:
        add_parquet_file(data_dir, name, [])
    add_parquet_file(data_dir, "lineitem", [], LINE_ITEM_SCHEMA)
