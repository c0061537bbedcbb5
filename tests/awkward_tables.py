"""Generate small input tables from a few edge-case values, so ties, duplicates and boundary values are common.

All names, ids and bodies, including the deliberately corrupted ones, are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snapharbor.domain import ACHIEVEMENTS, CHARACTERS, SKILL_GRADES

SCHEMAS = {
    "snapshot_replies": "reply_id bigint, bucket_name string, data_name string, logical_date date, "
    "fetched_at timestamp, http_status int, body string, error_text string",
    "landed_objects": "source_path string, body string, modified_at timestamp",
    "load_ledger": "uuid string, data_name string, date_info string, source_path string, status string, msg string, "
    "update_date timestamp",
    "status_changes": "change_id bigint, uuid string, status string, changed_at timestamp",
    "staged_characters": CHARACTERS.schema,
    "target_characters": CHARACTERS.schema,
    "staged_achievements": ACHIEVEMENTS.schema,
    "target_achievements": ACHIEVEMENTS.schema,
    "endpoint_catalog": "data_nm string, catalog_no int, display_name string",
    "backfill_specs": "run_id string, character_name string, from_date string, to_date string, data_nm string, "
    "triggered_at timestamp",
    "request_queue": "partition_id bigint, msg_offset bigint, published_at timestamp, msg_key binary, msg_value binary",
    "detail_replies": "call_id bigint, ocid string, request_date date, data_nm string, skill_grade string, "
    "caller string, called_at timestamp, elapsed_ms int, http_status int, body string, error_text string",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

SEOUL_MIDNIGHT = datetime(2024, 2, 29, 15, tzinfo=UTC)
DAYS = [date(2024, 2, day) for day in (9, 10, 19, 26, 27, 29)] + [
    date(2024, 3, 1),
    date(2024, 3, 2),
]
ACCOUNTS = ["a1", "a1", "A1", "a2", "a3", "", None]
OCIDS = ["o1", "o1", "o1", "O1", "o2", "o 3&x=~*/별", "\uffff", "😀", "", None]
NAMES = ["Ann", "ann", "Ann ", " Ann", "Anne", "An", "Nan", "O'N\\\"", "x", "", None]
NAMES += ["\u00e9", "e\u0301", "\u00c9", "별빛", "별😀"]
ENDPOINTS = [
    "character/" + name
    for name in ("basic", "stat", "skill", "item-equipment", "popularity", "dojang")
]
SNAPSHOT_ENDPOINTS = (
    ["character/list"] * 4
    + ["user/achievement"] * 3
    + ["character_list", "user/event_log"]
)
STATUSES = [
    "READY",
    "READY",
    "STAGING",
    "STAGING",
    "PROCESSING",
    "DONE",
    "FAIL",
    "FAIL",
    "ready",
    "READY ",
]
HTTP_STATUSES = [200] * 10 + [204, 400, 429, 499, 500, 503, None]
WRONG_TYPE_VALUES = [None, "7", 7, 7.0, 1.5, True, [], {}, [1], {"x": 1}, 10**20]
MALFORMED_JSON = [
    "",
    " ",
    "<html>",
    "{} junk",
    "{}{}",
    "1 2",
    "[1]]",
    "1,2",
    "{'a':1}",
    '{"a":',
    "😀" * 2100,
    None,
]
UNEXPECTED_SCHEMA_JSON = [
    "null",
    "7",
    '"text"',
    "true",
    "{}",
    "[]",
    "[null,1,[2]]",
    ' {"k": null} ',
    '{"k":{"x":[1]}}',
    '{"k":[]}',
]
JSON_FORMAT_VARIANTS = [
    '{"date":"a","n":100,"m":{"b":1.50,"a":"é"}}',
    '{"m": {"a": "\\u00e9", "b": 15e-1}, "n": 1E2, "date": null}',
    '{"n":100.0,"m":{"a":"é","b":1.5}}',
    '{"n":100,"m":{"a":"é","b":1.5},"z":null}',
    '{"a/b":{"~":[[],{},"1.0"],"":0},"Date":null,"ocid":"own","0":{"date":1}}',
    '[{"date":null,"ocid":5},{"date":3},null,"x"]',
    '{"deep":' * 20 + "[1]" + "}" * 20,
]


class EdgeCaseGenerator(random.Random):
    def instant(self) -> datetime:
        """Return a timestamp within a microsecond of a second, ten-second, ten-minute or day boundary."""
        seconds = self.choice([0, 0, 1, 9, 10, 20, 600, 610, 3600, -86400, -7 * 86400])
        return SEOUL_MIDNIGHT + timedelta(
            seconds=seconds, microseconds=self.choice([-1, 0, 0, 1])
        )

    def compact_day(self) -> str:
        return f"{self.choice(DAYS):%Y%m%d}"

    def flawed(self, **fields) -> dict:
        """Return ``fields`` with a few entries randomly dropped or replaced by values of the wrong type."""
        retained = {
            name: value for name, value in fields.items() if self.random() > 0.05
        }
        return {
            name: self.choice(WRONG_TYPE_VALUES) if self.random() < 0.1 else value
            for name, value in retained.items()
        }

    def some(self, factory) -> list:
        return [
            factory() if self.random() > 0.1 else self.choice(WRONG_TYPE_VALUES)
            for _ in range(self.randrange(5))
        ]

    def text(self, value) -> str | None:
        if self.random() < 0.2:
            return self.choice(MALFORMED_JSON + UNEXPECTED_SCHEMA_JSON)
        return json.dumps(
            value,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, 1, "\t"]),
        )

    def character(self) -> dict:
        return {
            "ocid": self.choice(OCIDS + [f"c{self.randrange(60)}"] * 5),
            "character_name": self.choice(NAMES),
            "world_name": self.choice(["w", "w", "w", "W", None]),
            "character_class": self.choice(["k", "k", "k", None]),
            "character_level": self.choice([1, 2, 200, -1, None]),
        }

    def achievement(self) -> dict:
        return {
            "achievement_id": self.choice([*range(-1, 9), None]),
            "achievement_name": self.choice(["n", "N", None]),
            "score": self.choice([0.0, 2.5, 10, -2.5, None]),
        }

    def snapshot(self) -> str | None:
        accounts = self.some(
            lambda: self.flawed(
                account_id=self.choice(ACCOUNTS),
                character_list=self.some(
                    lambda: self.flawed(**self.character(), badge={"tier": 1})
                ),
                achievement_achieve=self.some(
                    lambda: self.flawed(**self.achievement(), Score=1)
                ),
            )
        )
        envelopes = [
            {"account_list": accounts},
            {'"k\\': accounts},
            {"a": accounts, "b": []},
        ]
        return self.text(
            self.choice([accounts, accounts, accounts, *accounts[:1], *envelopes])
        )

    def detail(self, endpoint: str) -> str | None:
        if endpoint not in ENDPOINTS:
            return self.choice(JSON_FORMAT_VARIANTS + UNEXPECTED_SCHEMA_JSON[:6])
        stat_values = [
            "0",
            "007",
            "12",
            "340",
            "12",
            "5",
            "9" * 18,
            "9" * 19,
            "-1",
            "5\n",
            "٣",
        ]
        payload_factories = {
            "character/basic": lambda: {
                **self.character(),
                "character_exp": self.randrange(3),
                "guild_name": "g",
            },
            "character/popularity": lambda: {"popularity": 3},
            "character/dojang": lambda: {"best_floor": 4, "best_time": 5},
            "character/stat": lambda: {
                "final_stat": [
                    self.flawed(stat_name=name, stat_value=self.choice(stat_values))
                    for name in self.sample(
                        [
                            "strength",
                            "agility",
                            "intellect",
                            "luck",
                            "luck",
                            "power",
                            "Luck",
                        ],
                        7,
                    )
                ]
            },
            "character/skill": lambda: {
                "character_skill": self.some(
                    lambda: self.flawed(
                        skill_name=self.choice(NAMES), skill_level=self.randrange(-1, 9)
                    )
                )
            },
            "character/item-equipment": lambda: {
                "item_equipment": self.some(
                    lambda: self.flawed(
                        slot="s",
                        item_name="i",
                        stars=2,
                        option=self.flawed(attack=9, bonuses=self.some(lambda: "b")),
                    )
                )
            },
        }
        return self.text(
            self.flawed(
                date=self.choice([None, "2024-02-09T00:00+09:00"]),
                **payload_factories[endpoint](),
            )
        )

    def reply(self, body: str | None) -> tuple:
        status = self.choice(HTTP_STATUSES)
        return (
            (status, body, None)
            if status
            else (None, None, self.choice(["timed out", None, "e" * 2100]))
        )

    def endpoint(self) -> str:
        return self.choice(
            [
                *ENDPOINTS,
                "character/basic",
                "character/skill",
                "character/other",
                " a=b/%:c",
                "",
            ]
        )

    def message(self) -> bytes | None:
        day = self.choice(
            [
                *map(str, DAYS * 3),
                "2024-2-9",
                "2023-02-29",
                "0000-01-01",
                "2024-02-09\n",
                "20240209",
            ]
        )
        fields = self.flawed(
            run_id=f"r{self.randrange(80)}",
            character_name=self.choice(OCIDS),
            date=day,
            data_nm=self.endpoint(),
        )
        text = self.text(fields)
        value = None if text is None else text.encode()
        return value.replace(b"o", b"\xff") if value and self.random() < 0.05 else value

    def staged(self, record: dict, n_loads: int) -> tuple:
        account = self.choice(ACCOUNTS + [f"b{self.randrange(12)}"] * 3)
        return (
            account,
            *record.values(),
            self.compact_day(),
            f"u{self.randrange(n_loads)}",
            self.instant(),
        )


def build(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = EdgeCaseGenerator(seed)
    return {**_generate_snapshot_tables(rng), **_generate_backfill_tables(rng)}


def _generate_snapshot_tables(rng: EdgeCaseGenerator) -> dict[str, list[tuple]]:
    messages = [
        "",
        "API request failed: 429, x",
        "API request failed: 404, x",
        "API request failed: 5000, x",
    ]
    messages += ["API request failed: 500,", "x API request failed: 400, x"]
    ledger = []
    for i in range(260):
        endpoint = rng.choice(SNAPSHOT_ENDPOINTS)
        day = rng.compact_day()
        valid_path = f"{rng.choice('hhhabcdefg')}/{endpoint}/{day}_data.json"
        path = rng.choice(
            [valid_path] * 30
            + ["bare", "h/사본.json", "h//x", f"{valid_path}.tmp", f"/{valid_path}"]
        )
        ledger.append(
            (
                f"u{i}",
                endpoint,
                day,
                path,
                rng.choice(STATUSES),
                rng.choice(messages),
                rng.instant(),
            )
        )
    paths = sorted(
        {load[3] for load in ledger if rng.random() < 0.8}
        | {"z/character/list/20240209_data.json"}
    )
    changes = [
        (
            change_id,
            rng.choice(["u0", "U1", *(f"u{rng.randrange(90)}",) * 4]),
            rng.choice(STATUSES),
            rng.instant(),
        )
        for change_id in range(600)
    ]
    replies = [
        (
            reply_id,
            rng.choice("hhabcdefg"),
            rng.choice(SNAPSHOT_ENDPOINTS),
            rng.choice(DAYS),
            rng.instant(),
        )
        + rng.reply(rng.snapshot())
        for reply_id in range(400)
    ]
    dataset_tables = {
        "staged_characters": [
            rng.staged(rng.character(), rng.choice([9, 270])) for _ in range(700)
        ],
        "target_characters": [rng.staged(rng.character(), 270) for _ in range(60)],
        "staged_achievements": [
            rng.staged(rng.achievement(), rng.choice([9, 270])) for _ in range(700)
        ],
        "target_achievements": [rng.staged(rng.achievement(), 270) for _ in range(60)],
    }
    return {
        "snapshot_replies": replies,
        "load_ledger": ledger,
        "landed_objects": [
            (path, rng.snapshot() or "", rng.instant()) for path in paths
        ],
        "status_changes": changes + changes[::7],
        **{name: rows + rows[::9] for name, rows in dataset_tables.items()},
    }


def _generate_backfill_tables(rng: EdgeCaseGenerator) -> dict[str, list[tuple]]:
    input_names = [name for name in NAMES if name is not None] + [
        "Annn",
        "nna",
        "별",
        "ANN  ",
        " ",
        "y",
    ]
    start_dates = [
        "2024-02-09",
        "2024-2-9",
        "2024-02-26",
        "2024-02-27",
        "2023-12-25",
        "2024-02-29",
    ] * 2
    end_dates = [
        "2024-02-09",
        "2024-02-25",
        "2024-2-26",
        "2024-02-29",
        "2024-03-01",
        None,
    ] * 2
    invalid_bounds = [None, "", "2023-02-29", "2024-02-09 ", "0000-01-01", "9999-12-31"]
    specs = [
        (
            f"r{i}",
            ",".join(rng.choices(input_names, k=rng.choice([1, 1, 2, 3]))),
            rng.choice(start_dates + invalid_bounds),
            rng.choice(end_dates + invalid_bounds),
            rng.choice(
                [None, ",".join(rng.endpoint() for _ in range(rng.randrange(4)))]
            ),
            rng.instant(),
        )
        for i in range(120)
    ]
    queue = [
        (
            rng.choice([0, 0, 0, 1, 7]),
            offset,
            rng.instant(),
            rng.choice([b"character_info", None]),
            rng.message(),
        )
        for offset in rng.sample(range(10**12), 700)
    ]
    replies = []
    for call_id in rng.sample(range(-50, 5000), 2500):
        endpoint = rng.endpoint()
        grade = rng.choice(
            [*SKILL_GRADES, "1.0", None]
            if endpoint == "character/skill"
            else [None] * 15 + ["0"]
        )
        ocid, day = (
            ("o1", DAYS[0])
            if rng.random() < 0.3
            else (rng.character()["ocid"], rng.choice(DAYS))
        )
        called_at = rng.instant()
        is_outage = called_at.hour == 16 or called_at.day == 22 and rng.random() < 0.5
        reply = (503, "down", None) if is_outage else rng.reply(rng.detail(endpoint))
        call = (
            call_id,
            ocid,
            day,
            endpoint,
            grade,
            f"k{rng.choice([0, rng.randrange(60)])}",
            called_at,
        )
        replies.append((*call, rng.choice([None, 1, 50, 900]), *reply))
    return {
        "endpoint_catalog": [
            (endpoint, len(ENDPOINTS) - index, "label")
            for index, endpoint in enumerate(ENDPOINTS)
        ],
        "backfill_specs": specs,
        "request_queue": [*queue, (9, 0, SEOUL_MIDNIGHT, None, None)],
        "detail_replies": replies,
    }


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Any missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
