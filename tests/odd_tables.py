"""Small test tables of edge-case values. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.boosting.params import PARAMETER_TYPES
from tabwright.sources.tables import FEATURES, SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}
_START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
_TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "007",
    "7",
    "nan",
    "a&b",
    "\uffff",
    "\U0001f6a2",
    "\u00e9",
    "e\u0301",
    "it's",
    "${x}",
    "`",
]
_NAMES = [
    'a, "b"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "\ttab",
    " pad ",
    "#hash",
    '"',
    '""',
    "x" * 9000,
    "\ufeffmark",
]

RAW_LINES = [
    '1,1,3,"Vane, Mr. ""Iv""",male,22,1,0,007,7.25,,S',
    '-5,0,,"",,,,,"","","",',
    '"9","1","2", padded ,male,-0.5,-0,00000000000000000000003,a\\,0,"x\ny",\r',
    "9223372036854775807,1,2147483647,n,female,1,0,0,t,1,c,C",
    "9223372036854775808,1,1,n,female,1,0,0,t,1,c,C",
    "2,1,2147483648,n,female,1,0,0,t,1,c,C",
    f"2,1,1,n,female,{'9' * 400},0,0,t,1,c,C",
    f'3,1,1,"{"x," * 20000}{chr(34) * 20000}",female,1,0,0,t,1,c,C',
    *(
        f"4,1,1,n,male,{age},0,0,t,1,c,C"
        for age in ("1.", ".5", "1e3", "NaN", "+1", " 1", "1\n", "١", "1d", "-")
    ),
    *(f"5,{label},1,n,male,1,0,0,t,1,c,C" for label in ("", "2", "01", "-0", "1.0")),
    "6,1,1.0,n,male,1,0,0,t,1,c,C",
    ",1,1,n,male,1,0,0,t,1,c,C",
    *(
        f"7,1,1,{name},male,1,0,0,t,1,c,C"
        for name in ('a"b', '"a"b', ' "a"', '"open', '"a""', "a,b")
    ),
    '7,1,1,n,male,1,0,0,t,1,c,C,"',
    '7,1,1,n,male,1,0,0,t,1,c,"C"\n',
    "8,1,1,n,male,1,0,0,t,1,c",
    ",,,,,,,,,,,",
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
    " ",
    "",
    None,
]


def write_rows(path: Path, table_name: str, rows: list) -> None:
    schema = pa.schema(
        [
            (name, _TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table_name].split(", "))
        ]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    ids = rng.sample([*range(-40, 500), *(2**62 + i for i in range(20)), -(2**63)], 420)
    tables = {
        "passengers_train": [_make_labelled_passenger(rng, i) for i in ids[:300]],
        "passengers_test": [(i, *_make_passenger(rng, unseen=True)) for i in ids[300:]],
        "manifest_lines": _add_duplicates(rng, _make_manifest(rng, ids)),
        "feature_rows": [_make_feature_row(rng, i) for i in ids[:240]],
        "forest_nodes": _make_forest_nodes(rng),
        "submissions": _add_duplicates(rng, _make_submissions(rng, ids)),
        "search_grids": _add_duplicates(rng, _make_search_grids(rng)),
        "trial_log": _add_duplicates(rng, [_make_trial(rng, i) for i in ids[:120]]),
        "embeddings": [
            (i, _make_vector(rng), rng.choice([None, -1, 0, 4, 4, 9]))
            for i in range(90)
        ],
    }
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _make_passenger(rng: random.Random, unseen: bool = False) -> tuple:
    unseen_values = [77] if unseen else []
    return (
        rng.choice([1, 1, 2, 2, 3, 3, 3, -1, None, *unseen_values]),
        rng.choice([*_NAMES, *_TEXTS, None]),
        rng.choice(["female"] * 5 + ["male"] * 6 + ["Male", "male ", "", None]),
        rng.choice(
            [
                0.0,
                16.0,
                32.0,
                40.0,
                80.0,
                rng.uniform(0, 80),
                nan,
                None,
                None,
                *([-1.0, 81.0] if unseen else []),
            ]
        ),
        (
            rng.choice([0, 0, 0, 1, 2, 10, None, *unseen_values])
            if rng.random() > 0.01
            else 2**31 - 1
        ),
        rng.choice([0, 0, 1, 9, 11, None, *unseen_values]),
        rng.choice(
            ["HOT"] * 3 + [None, rng.choice(_TEXTS)] + [str(rng.randrange(90))] * 4
        ),
        rng.choice(
            [
                0.1,
                0.1,
                0.1,
                0.0,
                7.25,
                rng.expovariate(0.05),
                rng.expovariate(0.05),
                nan,
                None,
            ]
        ),
        rng.choice([None] * 40 + _TEXTS),
        rng.choice(
            ["S"] * 6
            + [
                "C",
                "C",
                "Q",
                "s",
                " ",
                "",
                "a.b",
                None,
                *(["X", "Y"] if unseen else []),
            ]
        ),
    )


def _make_labelled_passenger(rng: random.Random, passenger_id: int) -> tuple:
    passenger = _make_passenger(rng)
    survival_probability = (
        0.05 + 0.6 * (passenger[2] == "female") + 0.3 * (passenger[5] in (9, 11))
    )
    return (passenger_id, int(rng.random() < survival_probability), *passenger)


def _make_manifest(rng: random.Random, ids: list[int]) -> list:
    corrections = [
        f"{rng.choice(ids[:12])},{i % 2},1,v{i},male,,0,0,t,1.5,," for i in range(60)
    ]
    lines = rng.sample(RAW_LINES + corrections, len(RAW_LINES) + len(corrections))
    rows = [
        (i % 6, 2 + i, _START_TIME + timedelta(days=i % 6 * 2 % 3), line)
        for i, line in enumerate(lines)
    ]
    return [*rows, (0, 1, _START_TIME, corrections[0])]


def _make_feature_row(rng: random.Random, row_id: int) -> tuple:
    label = int(rng.random() < 0.4)
    flag = float(rng.random() < 0.25 + 0.5 * label)
    values = [
        flag,
        1 - flag,
        flag,
        None,
        nan,
        0.1,
        rng.choice([0.0, -0.0]),
        1e6 + rng.gauss(label, 1),
        rng.random() if label else None,
        rng.choice([0.3, None]) if flag else None,
        rng.random() if flag else nan,
        rng.choice([None] * 4 + [0.7 + label]),
    ]
    while len(values) < len(FEATURES):
        value = rng.gauss(label * (len(values) % 4) / 4, 1)
        value = [
            value,
            abs(value),
            float(int(abs(value) * 2)),
            int(value * 10) / 10,
            value**3,
        ][len(values) % 5]
        values.append(
            rng.choice([None, nan])
            if len(values) % 3 == 0 and rng.random() < 0.2
            else value
        )
    return (row_id, label, *values)


def _make_forest_nodes(rng: random.Random) -> list:
    tree_shapes = [
        range(1, 16),
        [1],
        [2, 3],
        [1, 2],
        [1, 2, 3, 6, 7, 9, 14, 15, 40, 41, 0, -2],
        range(1, 8),
    ]
    return [
        (
            model_id,
            3 * tree_index - 2,
            node_no,
            rng.choice([*FEATURES[:30], "f99", "F01", "survived", "row_id", None]),
            rng.choice([0.0, 0.5, 1.0, 0.1, -0.3, 0.0, 0.5, nan, None]),
            rng.gauss(0, 1),
        )
        for model_id in (-3, 8, 2**40)
        for tree_index, shape in enumerate(rng.sample(tree_shapes, len(tree_shapes)))
        for node_no in shape
    ]


def _make_submissions(rng: random.Random, ids: list[int]) -> list:
    timestamps = [
        _START_TIME + timedelta(days=day, microseconds=offset)
        for day in (0, 9, 400)
        for offset in (-1, 0)
    ]
    entrants = ["ann", "Ann", "", "\U0001f6a2"]
    rows = [
        (
            rng.choice(ids[270:320]),
            rng.choice(entrants),
            rng.choice([0, 0, 1, 1, 2, -1, None]),
            rng.choice(timestamps),
        )
        for _ in range(400)
    ]
    return [
        *rows,
        (ids[0], "no valid guess", None, _START_TIME),
        (ids[-1], "no label", 1, _START_TIME),
        (ids[0], "only no", 0, _START_TIME),
    ]


def _make_search_grids(rng: random.Random) -> list:
    return [
        (search_id, name, value)
        for search_id in range(6)
        for name in [*PARAMETER_TYPES, "Epoch", "workers"]
        for value in (1.0, rng.choice([1.0, 2.0, 2.0, 2.5, 3e9, nan, None]))
        if (search_id, name) != (4, "cover")
    ]


def _make_trial(rng: random.Random, trial_id: int) -> tuple:
    parameters = [rng.choice([1, 1, 1, 2]) for _ in PARAMETER_TYPES]
    matrix_strings = [
        "[[1 2]\n [3 4]]",
        " [ [ 01  2 ][0\n0 ] ]\n",
        f"[[1 2] [{'9' * 18} {'9' * 18}]]",
        f"[[1 2] [3 {'9' * 19}]]",
    ]
    matrix_strings += [
        "[[1 2] [3",
        "[[1\t2] [3 4]]",
        "[[1, 2], [3, 4]]",
        "[[12] [3 4]]",
        "[[1 2] [3 4]]x",
        "[[-1 2] [3 4]]",
        "",
        None,
    ]
    metrics = [rng.choice([0.5, 0.5, rng.random(), nan, None]) for _ in range(4)]
    search_id = rng.choice([0, 0, 0, 1, 2, rng.randrange(6, 16)])
    logged_at = _START_TIME + timedelta(hours=rng.randrange(900))
    return (
        trial_id,
        search_id,
        logged_at,
        *parameters,
        rng.choice([rng.random(), nan]),
        rng.choice(matrix_strings),
        *metrics,
    )


def _make_vector(rng: random.Random) -> list | None:
    elements = [
        0.25,
        *(
            rng.choice([None, nan, float("inf")] + [rng.gauss(0, 1)] * 9)
            for _ in range(rng.randrange(5))
        ),
    ]
    return rng.choice([None, []] + [elements] * 10)
