"""Source tables made up mostly of edge cases, skewed so that one key has a third of the rows.

All data is synthetic, including the deliberately truncated and malformed text.
"""

import json
import random
from datetime import date

from tests.builders import feed_timestamp, page, make_trial, make_update

TRIAL_IDS = ["HOT"] * 30 + [f"T{i}" for i in range(55)] + [None, None, "", "t1", "T1 "]
STATUSES = ["COMPLETED"] * 6 + [
    "TERMINATED",
    "WITHDRAWN",
    "SUSPENDED",
    "RECRUITING",
] * 2
STATUSES += ["UNKNOWN", "Unknown", "Completed", "COMPLETED ", "PAUSED", "", None]
DATES = [
    "2010-01-01",
    "2010-01",
    "2012-02-29",
    "2015-06",
    "2018-03-09",
    "2021-11-30",
] * 3
DATES += [
    "2024-12",
    "2024-12-31",
    "2009-12-31",
    "2009-12",
    "2025-01",
    "2025-01-01",
    "2099-12-31",
]
DATES += [
    "2013-02-29",
    "2016-13",
    "2016-00",
    "2014",
    "2012-7",
    "2015/03/09",
    "2017-06-01T00:00",
]
DATES += [" 2018-05-04", "2018-05-04\n", "２０１８-05", "yyyy-mm", "", None]
POSTED_DATES = [
    date(2009, 12, 31),
    date(2010, 1, 1),
    date(2019, 12, 31),
    date(2020, 1, 1),
]
POSTED_DATES += [date(2026, 12, 31), date(2027, 1, 1), None]
ENROLLMENT_COUNTS = [
    -5,
    0,
    1,
    49,
    50,
    99,
    100,
    199,
    200,
    499,
    500,
    999,
    1000,
    3_000_000_000,
    None,
]
SPONSOR_CLASSES = ["INDUSTRY"] * 5 + [
    "NIH",
    "OTHER",
    "FED",
    "UNKNOWN",
    "industry",
    " ",
    "(none)",
    "",
    None,
]
SPONSOR_NAMES = ["Acme"] * 4 + [
    "Unknown",
    None,
    "",
    "acme",
    "Zed",
    "Émile",
    "\U0001d6fd Labs",
    "Ｖ Labs",
]
PHASES = [
    "PHASE1",
    "PHASE2",
    "PHASE3",
    "PHASE4",
    " PHASE2",
    "PHASE3\xa0",
    "PHASE1\t",
    "PHASE2B",
]
PHASES += ["EARLY_PHASE1", "PHASE0", "NA", "phase2", "(all)", "(none)", " ", ""]
CONDITIONS = ["Marsh Fever"] * 4 + [
    "marsh fever",
    "MARSH-FEVER",
    "Marsh Fevers",
    "Marsh Fever\t",
]
CONDITIONS += ["\N{IDEOGRAPHIC SPACE}Gout\N{THIN SPACE}", "Gout", "Goût"]
CONDITIONS += ["Healthy", "unHEALTHY diet"]
CONDITIONS += [
    "Zed",
    "abc",
    "Ｖ",
    "\U0001d6fd",
    "---",
    "A",
    "B",
    "C",
    "Loop 1",
    " ",
    "",
]
COUNTRIES = ["Northland"] * 4 + [
    " Northland",
    "Île d'Or",
    "Korvia, Republic of",
    'Say "Hi"',
]
COUNTRIES += ["Back\\slash", "Tab\t", ",", ", ", "\xa0", " ", "", None]
INTERVENTION_TYPES = ["DRUG", "DRUG", "DEVICE", " DRUG", "drug", " ", "", None]
INVALID_JSON_ARRAYS = [
    None,
    "",
    " ",
    "null",
    '"Northland"',
    '{"name": "x"}',
    '["Cut',
    '["a",',
    "['a']",
]
INVALID_JSON_ARRAYS += ['["a"] trailing', '["a"]["b"]', '["a"]]', '["a"], ["b"]']
INVALID_PAGES = [
    None,
    "",
    "null",
    "[]",
    "<html>Busy</html>",
    '{"studies": [{"protocolSection": {',
]
INVALID_PAGES += [
    '{"studies": [{}]',
    '{"studies": [{}]} trailing',
    '[{"studies": [{}]}]',
]
INVALID_PAGES += ["{'studies': [{}]}", '{"studies": [{}]}{"studies": []}']
TEXTS = [
    "Plain",
    'Say "no", twice',
    "Two\r\nlines\n",
    "Back\\slash\\",
    " padded\t",
    "NULL",
    "#1",
]
TEXTS += ["µg ≥ 3 " * 20, "µg ≥ 3 " * 20 + "!", "\r", "", None]

MAPPING = [
    *[("marsh fever", "Marsh Fever")] * 2,
    ("MARSH-FEVER", "Swamp Fever"),
    ("MARSH-FEVER", "Marsh Fever"),
    ("MARSH-FEVER", None),
    (" Gout", "Padded"),
    ("Gout", "Gout"),
    ("Goût", "Gout"),
    ("Zed", None),
    (None, "abc"),
    (None, None),
    ("A", "B"),
    ("B", "C"),
    ("C", "Healthy Adults"),
    ("Into Loop", "Loop 1"),
    ("Loop 1", "Loop 2"),
    ("Loop 2", "Loop 1"),
    ("---", ""),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every source table except the CSV lines, keyed by table name."""
    rng = random.Random(seed)
    raw_trials = [_random_trial(rng, rng.choice(TRIAL_IDS)) for _ in range(150)]
    raw_trials += [_random_trial(rng, f"ONCE{i}") for i in range(60)]
    nct_ids = TRIAL_IDS + [f"ONCE{i}" for i in range(40)] + ["NEW1", "NEW2", "NEW3"]
    updates = [
        make_update(
            37 * i - 500,
            hour=rng.randrange(60),
            late=rng.choice([0, 1, 1.01, 400]),
            **record,
        )
        for i, record in enumerate(
            [_random_trial(rng, rng.choice(nct_ids)) for _ in range(200)]
            + raw_trials[-5:]
        )
    ]
    unseen_values = {"lead_sponsor_class": "NEW", "conditions": "Rare Pox| Rare Pox"}
    updates.append(make_update(2**40, "NEW4", 70, **unseen_values))
    checkpoints = [
        (
            i,
            rng.choice([1, 2, 3, 9]),
            feed_timestamp(rng.randrange(0, 12, 4)),
            rng.choice(["", "p2"]),
            i,
            5 * i,
        )
        for i in range(10)
    ]
    return {
        "raw_trials": raw_trials + rng.choices(raw_trials, k=20),
        "trial_updates": updates + rng.choices(updates, k=30),
        "api_pages": [_random_page(rng, i) for i in range(70)],
        "extract_checkpoints": checkpoints,
        "condition_map": MAPPING,
    }


def _random_sample(rng: random.Random, values: list) -> list:
    return rng.choices(values, k=rng.choice([0, 1, 1, 2, 3, 6]))


def _random_json_array(rng: random.Random, values: list) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(INVALID_JSON_ARRAYS)
    format_options = rng.choice([{}, {}, {"separators": (",", ":")}, {"indent": 1}])
    return json.dumps(
        _random_sample(rng, values), ensure_ascii=rng.random() < 0.2, **format_options
    )


def _random_trial(rng: random.Random, nct_id: str | None) -> dict:
    events = [
        {"disposition_type_code": "STOP", "disposition_date": rng.choice(DATES)},
        {"disposition_type_code": "", "disposition_description": rng.choice(TEXTS)},
        None,
        "not an object",
    ]
    return make_trial(
        nct_id,
        brief_title=rng.choice(TEXTS),
        overall_status=rng.choice(STATUSES),
        start_date=rng.choice(DATES),
        start_date_type=rng.choice(["ACTUAL", "ACTUAL", "ESTIMATED", None]),
        primary_completion_date=rng.choice(DATES),
        completion_date=rng.choice(DATES),
        completion_date_type=rng.choice(["ACTUAL", "ACTUAL", "actual", None]),
        study_first_posted_date=rng.choice(POSTED_DATES),
        phases=rng.choice(["|".join(_random_sample(rng, PHASES))] * 9 + [None]),
        primary_purpose=rng.choice([None, None, "", "OWN"]),
        enrollment_count=rng.choice(ENROLLMENT_COUNTS),
        lead_sponsor_name=rng.choice(SPONSOR_NAMES),
        lead_sponsor_class=rng.choice(SPONSOR_CLASSES),
        conditions=rng.choice(["|".join(_random_sample(rng, CONDITIONS))] * 9 + [None]),
        keywords=rng.choice([None, "", "|", "pain|pain |Pain", "heat"]),
        brief_summary=rng.choice(TEXTS),
        is_fda_regulated_drug=rng.choice([True, False, None]),
        locations_count=rng.randrange(4),
        countries=_random_json_array(rng, COUNTRIES + [7, True]),
        intervention_types=_random_json_array(rng, INTERVENTION_TYPES),
        disposition_events=_random_json_array(rng, events),
    )


def _random_page(rng: random.Random, fetch_id: int) -> dict:
    page_tokens = [None, "", "p1", "p2", "p3", "p4", "P1"]
    body = _drop_random_keys(
        rng,
        totalCount=rng.choice([None, None, 0, 5]),
        studies=[_random_study(rng) for _ in range(rng.randrange(6))],
        nextPageToken=rng.choice([*page_tokens, "lost"]),
    )
    is_invalid = fetch_id < len(INVALID_PAGES)
    text = (
        INVALID_PAGES[fetch_id]
        if is_invalid
        else json.dumps(body, indent=rng.choice([None, 1]))
    )
    run_id = 5 if fetch_id == 0 else rng.choice([1, 1, 2, 3, 4])
    return page(fetch_id, text, run_id, rng.choice(page_tokens), hour=rng.randrange(12))


def _random_study(rng: random.Random) -> dict | None:
    def random_date_struct() -> dict:
        return _drop_random_keys(rng, date=rng.choice(DATES), type="ACTUAL")

    event = _drop_random_keys(
        rng, dispositionTypeCode="STOP", dispositionDescription=rng.choice(TEXTS)
    )
    protocol = _drop_random_keys(
        rng,
        identificationModule=_drop_random_keys(
            rng, nctId=rng.choice(TRIAL_IDS), briefTitle=rng.choice(TEXTS)
        ),
        statusModule=_drop_random_keys(
            rng,
            overallStatus=rng.choice(STATUSES),
            startDateStruct=random_date_struct(),
            completionDateStruct=random_date_struct(),
            studyFirstPostDateStruct=random_date_struct(),
        ),
        descriptionModule=rng.choice(
            [{"briefSummary": rng.choice(TEXTS)}] * 9 + ["no object"]
        ),
        designModule=_drop_random_keys(
            rng,
            phases=_random_sample(rng, PHASES[:8]),
            primaryPurpose=rng.choice([None, "OLD PLACE"]),
            designInfo=_drop_random_keys(
                rng, primaryPurpose=rng.choice(["TREATMENT", "PREVENTION", ""])
            ),
            enrollmentInfo=_drop_random_keys(
                rng, count=rng.choice([*ENROLLMENT_COUNTS, "many", 1.5, 10**20])
            ),
        ),
        sponsorCollaboratorsModule={
            "leadSponsor": {
                "name": rng.choice(SPONSOR_NAMES + TEXTS),
                "class": rng.choice(SPONSOR_CLASSES),
            }
        },
        oversightModule=_drop_random_keys(
            rng, isFdaRegulatedDrug=rng.choice([True, False])
        ),
        conditionsModule=_drop_random_keys(
            rng, conditions=_random_sample(rng, [*CONDITIONS, "Two\nLines"])
        ),
        contactsLocationsModule={
            "locations": [{"country": c} for c in _random_sample(rng, COUNTRIES)]
        },
        armsInterventionsModule={
            "interventions": [
                {"type": t} for t in _random_sample(rng, INTERVENTION_TYPES)
            ]
        },
        dispositionEventsModule={"dispositionEvents": _random_sample(rng, [event])},
        unlistedModule={"nested": [1, {"deep": True}]},
    )
    return rng.choice([{"protocolSection": protocol}] * 20 + [{}, None])


def _drop_random_keys(rng: random.Random, **fields: object) -> dict:
    """Return ``fields`` with keys randomly omitted to simulate missing JSON fields."""
    return {name: value for name, value in fields.items() if rng.random() < 0.92}
