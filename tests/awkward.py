"""Edge-case dataset for testing the jobs. All rows, including the malformed files, are synthetic."""

import json
from datetime import UTC, date, datetime
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casemill.schemas import VERSION_KEY
from casemill.sources.dataset import TABLE_SCHEMAS
from tests.helpers import make_event, page, report

IDS = [
    "42",
    "042",
    " 42 ",
    "\t42",
    "42\n",
    "",
    "4 2",
    "-42",
    "٤٢",
    "9" * 18,
    "9" * 19,
    "0",
    None,
]
DATES = [
    *[
        "20240229",
        "20230229",
        "00000101",
        "00010101",
        "15821010",
        "20111230",
        "99991231",
    ],
    *["202402", "202413", "2024", "0000", "20240101\n", " 2024", "2024011", "", None],
]
NUMBERS = [
    *[
        "5",
        "5.",
        ".5",
        "+5e-1",
        " 5 ",
        "-0",
        "0",
        "1e-60",
        "3.4e38",
        "3.5e38",
        "16777217",
    ],
    *["5d", "5f", "0x1p3", "1,5", "1_0", "NaN", "Infinity", "5\t", ".", "e5", "", None],
]
NAMES = [
    *[
        "and",
        "AND",
        "éand b",
        "a_and_b",
        "A, B, and C",
        "A / B",
        "x\x0b5",
        "Zol XR\n",
        "é1 2é",
    ],
    *["-Zol-", "Zol\xa0ER", "Zol 5 MG ER", "123", "???", " ", "", "unknown", None],
    *["𝒳ol", "\uffefol"],
    *[
        "Zolvex",
        "Zolvax",
        "Zolvx",
        "Zlovex",
        "Zolvaxx",
        "q" * 3000,
        "q" * 1500 + "r" + "q" * 1499,
    ],
]
CODES = [
    "1",
    "2",
    "3",
    "5",
    "01",
    " 05 ",
    "10",
    "0",
    "003",
    "801",
    "1 ",
    "+1",
    "x",
    "",
    None,
]


def _build_edge_case_files() -> dict[str, str]:
    valid_page = page(report(70, [("Zol", "zolamide")], [("Rash", "1")]))
    large_report = report(
        71, [(f"Brand{n}", f"base{n}") for n in range(300)], serious="1"
    )
    return {
        "2026-07-01_10.json": page(
            report(42, [("Late", "lateine")], serious="1"), large_report
        ),
        "2026-07-01_2.json": page(
            report("042", [("Early", "earline")], [("Itch", "5")])
        ),
        "2026-07-01_002.json": page(
            report(42), report(43, [(None, None)], [(None,), ("7",)])
        ),
        "2026-07-01_11.json": page(report(43, receivedate="20230229"), None, {}),
        "2026-07-01_12.json": page(
            {"safetyreportid": 44, "serious": 1, "extra": [[True]]}
        ),
        "2026-02-30_0.json": valid_page,
        "0000-01-01_0.json": valid_page,
        "2026-07-02_0.json": valid_page + " trailing",
        "2026-07-02_1.json": valid_page + valid_page,
        "2026-07-02_2.json": f"[{valid_page}]",
        "2026-07-02_3.json": "null",
        "2026-07-02_4.json": "",
        "2026-07-02_5.json": valid_page[:-1],
        "2026-07-02_6.json": '{"results": {}}',
        "2026-07-02_7.json": page(report(72), report(73, patient="none")),
        "2026-07-02_8.json": page(
            report(74, patient={"drug": [{"activesubstance": "zol"}]})
        ),
        "2026-07-02_08.json": '{"results": null}',
        "2026-07-02_9.json": valid_page.replace('"', "'"),
        "2026-07-02_14.json": json.dumps(json.loads(valid_page), indent=2) + "\n",
        "2026-07-02_11.JSON": valid_page,
        "2026-07-02_12.gz": valid_page,
        "2026-07-02_13.json\n": valid_page,
        "_hidden.json": valid_page,
        ".hidden.json": valid_page,
        "a+b %20 [1]{2}*:é.json": valid_page,
    }


def _build_edge_case_rows() -> dict[str, list[dict]]:
    def make_source_position(i: int) -> dict:
        day, page_no = 1 + i % 2, 1000 + i % 3 * 4500
        return {"source_file": f"2026-03-0{day}_{page_no}.json", "report_pos": i}

    def make_overrides(field: str, values: list) -> list[dict]:
        return [{field: value} for value in values]

    overrides = [
        *make_overrides("safetyreportid", IDS),
        *make_overrides("transmissiondate", DATES),
        *make_overrides("patientweight", NUMBERS),
        *make_overrides("serious", CODES),
        {"safetyreportid": "x", "receivedate": "x", "patientonsetage": "x"},
    ]
    staged = [
        {"safetyreportid": str(i % 30)} | make_source_position(i) | override
        for i, override in enumerate(overrides)
    ]
    version_keys = [{name: row[name] for name in VERSION_KEY} for row in staged]
    version_keys.append({"safetyreportid": "5", **make_source_position(999)})
    entries = list(
        zip(version_keys * 4, cycle(NAMES), cycle(DATES), cycle(NUMBERS), cycle(CODES))
    )
    drugs = [
        version_key
        | {
            "medicinalproduct": name,
            "activesubstancename": substance,
            "drugcharacterization": code,
            "drugstartdate": day,
            "drugstructuredosagenumb": number,
            "drugstructuredosageunit": unit,
        }
        for version_key, name, day, number, code in entries
        for substance, unit in ((name, code), ("Zolamide", "002"), ("zolamide", "003"))
    ]
    reactions = [
        version_key | {"reactionmeddrapt": name, "reactionoutcome": code}
        for version_key, name, _, _, code in entries
    ]

    feed = [
        report(
            i % 5,
            [(name, name), ("Zol", "zolamide")],
            transmissiondate=day,
            serious="1",
        )
        | {"feed_seq": (-1) ** i * (10**12 + i)}
        for i, (name, day) in enumerate(zip(NAMES, cycle(DATES)))
    ]
    feed.append({"feed_seq": -5, "transmissiondate": "20260630", "safetyreportid": "7"})
    feed.append(
        report(8, transmissiondate="20240101", patient={"drug": [None]})
        | {"feed_seq": -6}
    )

    duplicate_fields = {
        "receive_date": date(2025, 1, 1),
        "patient_onset_age": 40.0,
        "patient_onset_age_unit": "year",
    }
    ages = [float("nan"), float("nan"), float("inf"), -0.0, 0.0, -1.0, 120.0, 120.5]
    events = [
        make_event(1, serious=True, transmission_date=None),
        make_event(1, transmission_date=date(2027, 1, 1), seriousness_death=True),
        make_event(2, serious=True),
        *[make_event(event_id, serious=True) for event_id in (None, *range(20, 40))],
        *[make_event(event_id, **duplicate_fields) for event_id in (3, 4, 4, 5)],
        make_event(5, **duplicate_fields | {"patient_onset_age": None}),
        *[
            make_event(10 + i, **duplicate_fields | {"patient_onset_age": age})
            for i, age in enumerate(ages)
        ],
    ]
    drug_facts = [
        {"event_id": 2, "drug_id": drug_id, "drug_role": "suspect"}
        for drug_id in range(1, 1500, 4)
    ]
    drug_facts += [
        {
            "event_id": row["id"],
            "drug_id": drug_id,
            "drug_role": "Suspect ",
            "dosage_unit": "mg",
        }
        | {"dosage": row.get("patient_onset_age")}
        for row in [*events, {"id": 999}]
        for drug_id in (-3, -2, -1, -9, None)
    ]
    reaction_facts = [
        {"event_id": row["id"], "reaction_name": name, "reaction_outcome": outcome}
        for row in [*events, {"id": 999}]
        for name, outcome in (
            ("itch", "fatal"),
            ("itch", "Fatal"),
            ("", "fatal"),
            (None, "fatal"),
        )
    ]
    substances_by_id = {-3: "𝒳amide", -2: "\uffefamide", -1: "𝒳amide"}
    landed_at = datetime(2026, 7, 9, 23, 59, tzinfo=UTC)
    return {
        "feed_reports": feed,
        "bronze_files": [
            {"file_name": name, "landed_at": landed_at, "body": body}
            for name, body in _build_edge_case_files().items()
        ],
        "staged_reports": staged + staged[:20],
        "staged_drugs": drugs,
        "staged_reactions": reactions,
        "history_events": events,
        "history_drugs": drug_facts,
        "history_reactions": reaction_facts,
        "drug_ingredients": [
            {
                "id": drug_id,
                "medicinal_product": f"brand {drug_id}",
                "active_substance": name,
            }
            for drug_id, name in substances_by_id.items()
        ],
    }


def write_edge_case_dataset(source: Path, target: Path) -> str:
    """Copy a dataset with the edge-case rows appended, and return the target directory."""
    edge_case_rows = _build_edge_case_rows()
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target / f"{name}.parquet"
        )
    return str(target)
