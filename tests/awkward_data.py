"""A small synthetic dataset of edge cases, including deliberately malformed text.

Values are drawn from short lists, so ties, duplicates, nulls and boundary values are common.
Keys are skewed: one hot key accounts for a third of each table.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatehouse.sources.dataset import SCHEMAS

ALL_SCHEMAS = SCHEMAS | {
    "nation": "n_nationkey int, n_name string",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "events": "event_id bigint, props string",
}

TEXTS = [
    None,
    "",
    " ",
    "general",
    "General",
    "general ",
    "NA",
    "null",
    "\\N",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "\ttab",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f600",
    "\uffee",
    "#hash",
    "bell\x07\x1f",
]
SESSION_STATES = [
    None,
    "starting",
    "starting",
    "idle",
    "idle",
    "busy",
    "success",
    "dead",
    "error",
    "killed",
    "shutting_down",
    "DEAD",
    "",
]
STATEMENT_STATES = [
    None,
    "waiting",
    "running",
    "error",
    "cancelled",
    *["available"] * 5,
]
LOG_LINES = [
    None,
    "",
    "  ",
    "Exception in main: boom 12",
    "Errors so far: 3",
    " Error indented",
    "ERROR x",
    "may not IMPERSONATE kim",
    "Permission denied",
    "JAR not found",
    "ClassNotFoundException: a.B",
    "Unknown queue 'x'",
    "insufficient resources",
    "Caused by: disk 7 full",
    "Caused by: ",
    "caused by: lower",
    "\tat a.B(c.scala:1)",
    "2024-03-10 02:30:00 INFO in the skipped hour",
    "2024-01-01 10:00:00 ERROR two\nlines ",
    "2024-01-01 10:00:00 WARN ",
    "2024-01-01 10:00:00 WARN",
    "2024-01-01 10:00:00 TRACE other level",
    "2024-02-30 10:00:00 INFO no such day",
    "2024-01-01 24:00:00 INFO no such hour",
    "2024-01-01 10:00:60 INFO no such second",
]
BROKEN_BODIES = [
    None,
    "",
    "\n\n",
    " ",
    "\r\n",
    "{}",
    "<html>",
    '"text"',
    "null",
    "[]",
    '[{"id":1}]',
    '{"id":1',
    '{"id":1,"state":"idle"} x',
    '{"id":1}{"id":1}',
    "{'id':1}",
    '{"id":1},{"id":1}',
]
# The second timestamp falls just before the daylight saving time gap in New York.
BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 3, 10, 1, 55),
    datetime(2024, 2, 1),
]
OFFSETS = [
    0,
    0,
    0.000001,
    0.0015,
    -0.0015,
    1,
    60,
    300,
    300.000001,
    1799.999999,
    1800,
    1801,
    90000,
]


class _EdgeCaseGenerator(random.Random):
    def pick(self, *choices):
        return self.choice(choices)

    def key(self, num_keys):
        return 1 if self.random() < 1 / 3 else self.randrange(num_keys)

    def link(self, num_keys):
        return self.pick(None, 9999, *[self.key(num_keys)] * 10)

    def moment(self, base_index=None):
        start = (
            self.choice(BASE_TIMESTAMPS)
            if base_index is None
            else BASE_TIMESTAMPS[base_index % len(BASE_TIMESTAMPS)]
        )
        return start + timedelta(seconds=self.choice(OFFSETS))

    def lines(self, max_lines):
        return self.choices(LOG_LINES, k=self.randrange(max_lines + 1))

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 25
        self.shuffle(rows)
        return rows

    def fact(self, fact_id, revision):
        fact_date = self.pick(
            None, date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29)
        )
        measure = self.pick(None, 0.0, -0.0, 20.0, 500.0, 1 / 3, -1234.5, 1e7, 2.5e-9)
        units = self.pick(None, 0, -7, 20, 21, 32767, -32768)
        group_key = self.choice(TEXTS)
        note = self.choice(TEXTS)
        account_id = self.link(12)
        return (
            fact_id,
            revision,
            fact_date,
            group_key,
            measure,
            units,
            note,
            account_id,
            self.moment(),
        )

    def csv_line(self):
        fields = [
            self.pick("1", "007", '"42"', "9" * 18, "5", "6", "9" * 19, "", "-1", " 1"),
            self.pick("2024-02-29", '"2024-01-01"', "", '""', "2023-02-29", "2024-1-1"),
            self.pick(
                "a", '"a, b"', '"say ""hi"""', "", '""', " x ", "NA", "a\\", '"a\\"'
            ),
            self.pick("1.5", "-2", "", '"3.25"', "0.0", '"1,5"', "1.", "1e3", "NA"),
            *self.pick(["note"], [""], ['""""'], ["倉"], ["x"], [], ["a", "b"]),
        ]
        header = "fact_id,fact_date,group_key,measure,extra"
        return self.pick("", "   ", "\t", header, "1;2;3;4;5", *[",".join(fields)] * 25)

    def attempt(self, attempt_id):
        memory_sizes = (
            None,
            "4G",
            "512m",
            "2g",
            "64G",
            "999999G",
            "1234567M",
            "4 G",
            "4G\n",
            "",
        )
        counts = (None, None, 1, 2, 2, 4, 8, 0, -1, 100_000)
        return (
            attempt_id,
            self.link(6),
            self.moment(attempt_id),
            self.pick(None, "", "kim", "kim", 'k"é\\'),
            self.pick(
                None, "", "https://g/SPARK2", "https://g/spark2/spark3", "https://g/"
            ),
            self.pick(
                None,
                "",
                "HDFS:///b-3.0-2.12.jar",
                "file://b-2.4-2.12.jar",
                "http://j",
                "j",
            ),
            *self.choices(memory_sizes, k=2),
            *self.choices(counts, k=2),
            self.pick(None, "default", "open", "Default", ""),
            self.pick(None, 0, 60, 1800),
            self.pick(None, None, "", "app"),
            self.pick(None, True, False),
            self.pick(None, "shell", "builtin"),
        )

    def session(self, session_id):
        return (
            session_id,
            self.link(80),
            self.choice(SESSION_STATES),
            self.pick(None, "spark"),
            self.pick(None, "", "kim", "KIM"),
            self.pick(None, "kim", ""),
            self.pick(None, *[f"app_{self.key(12)}"] * 5),
            self.pick(
                None,
                {},
                {"b": None},
                {"b": "1", "B": "", "a-": "2", "a": "3", "c": None},
            ),
            self.pick(None, self.lines(2), self.lines(5), self.lines(70)),
            self.moment(session_id),
            self.pick(None, self.moment(), *[self.moment(session_id)] * 3),
        )

    def code(self):
        target_table, left_table, right_table = (
            f"db.t{self.key(70)}" for _ in range(3)
        )
        return self.pick(
            self.choice(TEXTS),
            f"SELECT 1 FROM {left_table} JOIN\t{right_table} join {left_table} from from {target_table},",
            f"\n CREATE TABLE db.t{self.randrange(70)} AS SELECT * FROM\r\n{left_table}",
            f"create table if not exists {target_table} as select 1 from {left_table} x join {right_table}",
            f"create table {target_table}(a int) from {left_table}",
            f"select 1 xfrom {left_table} from a.b.c join (d.e) from f.g",
        )

    def statement(self, record_id):
        output = {
            "status": self.pick(None, "ok", "ok", "ok", "error", "error", "ERROR"),
            "evalue": self.pick(None, "", "row 12 bad", "row 7 bad", "Row 7 bad"),
            "traceback": self.pick(None, [], [None], ["a\n", None, " b"]),
            "mime_data": self.pick(
                None,
                {},
                {"text/html": "<b>", "text/plain": self.choice(TEXTS)},
                {"text/plain": ""},
            ),
        }
        return (
            record_id,
            self.key(110),
            self.pick(None, *range(9)),
            self.code(),
            self.choice(STATEMENT_STATES),
            self.pick(None, *[output] * 6),
            self.moment(record_id),
            self.pick(None, self.moment(record_id), self.moment(record_id)),
        )

    def session_body(self, session_id):
        invalid_ids = (session_id + 1, str(session_id), float(session_id), 2**63, None)
        return {
            "id": self.pick(*[session_id] * 12, *invalid_ids),
            "state": self.pick(*SESSION_STATES, 5, "5", {"state": "idle"}),
            "kind": self.pick("spark", "spark", "spark", "Spark", None, True),
            "appId": self.pick(None, "app é\n", 7, "[1]"),
            "owner": self.pick(None, "kim", 1),
            "msg": self.pick(None, "gone", ["gone"]),
            "log": self.pick(
                None, "Error", {"a": 1}, self.lines(6), [1, {"a": []}, "Error x"]
            ),
        }

    def statement_body(self, statement_id):
        return {
            "id": self.pick(*[statement_id] * 8, -1, 10**18, "1", None),
            "output": self.pick(
                None,
                None,
                {},
                "text",
                [{"status": "error"}],
                {"status": 1},
                {"status": "ok", "data": {"text/plain": "1"}},
                {"status": "error"},
            ),
            "state": self.pick(*STATEMENT_STATES, *["running"] * 14, 3),
        }

    def response(self, response_id):
        session_id = self.key(40)
        statement_id = self.key(4)
        path = f"/sessions/{session_id}"
        edge_case_paths = (
            path + "\n",
            path + "/",
            f"/sessions/0{session_id}",
            "/sessions/" + "1" * 19,
        )
        sessions = self.pick(
            None, "x", [], [self.session_body(session_id), 5, None, "{}", []]
        )
        method, url, payload = self.pick(
            ("GET", "/sessions", {"sessions": sessions}),
            *[("POST", "/sessions", self.session_body(session_id))] * 2,
            *[("GET", path, self.session_body(session_id))] * 5,
            ("DELETE", path, {"msg": "deleted"}),
            *[("POST", f"{path}/statements", self.statement_body(statement_id))] * 3,
            *[
                (
                    "GET",
                    f"{path}/statements/{statement_id}",
                    self.statement_body(statement_id),
                )
            ]
            * 7,
            (
                self.pick("GET", "get"),
                self.choice(edge_case_paths),
                self.session_body(session_id),
            ),
        )
        body = json.dumps(payload, indent=self.pick(None, None, 1))
        if self.random() < 0.1:
            body = body.replace('"state"', '"st\\u0061te"').replace(
                '"dead"', '"de\\u0061d"'
            )
        return (
            response_id,
            self.pick(self.link(80), *[session_id] * 5),
            self.link(12),
            self.moment(session_id),
            self.moment(),
            method,
            url,
            self.pick(None, 200, 200, 200, 201, 400, 503),
            self.pick(None, 0, 5, 2**31 - 1),
            self.pick(self.choice(BROKEN_BODIES), *[body] * 8),
        )

    def file_request(self, request_id):
        length = self.pick(7, 7, 7, 6, "7", 7.0, None)
        payload = {
            "boolean": self.pick(True, False, "true"),
            "FileStatus": {"length": length},
        }
        return (
            request_id,
            self.link(60),
            self.link(12),
            self.moment(0),
            self.pick(
                "MKDIRS", "CREATE", "UPLOAD", "UPLOAD", "upload", *["GETFILESTATUS"] * 3
            ),
            self.pick(None, "/b-3.0-2.12.jar"),
            self.pick(None, 200, 403, 404),
            self.pick(None, 0, 0, 7),
            self.pick(None, "", " ", *["https://node/"] * 5),
            self.pick(None, 7, 7, 7),
            self.pick(self.choice(BROKEN_BODIES), *[json.dumps(payload)] * 5),
        )

    def tables(self):
        dates = (
            None,
            "",
            "2024-01-01",
            "2023-12-31",
            " 2024-01-02",
            "2024-02-30",
            "2024-01-02\n",
        )
        points = (None, -(2**31), 2**31 - 1, 0, 50, 51)
        fact_keys = sorted(
            {(self.key(150), self.pick(1, 1, 2, 3, 40)) for _ in range(300)}
        )
        log_keys = sorted(
            {(self.key(14), self.key(3), self.randrange(400)) for _ in range(900)}
        )
        order_dates = (None, datetime(1998, 1, 1), datetime(1997, 12, 31, 23, 59, 59))
        props = [*BROKEN_BODIES, '{"k": -1}', '{"k": "1"}', '{"K": 1}', '{"k": 1.5}']
        return {
            "accounts": [(n, f"user{n}", self.choice(TEXTS[:-1])) for n in range(15)],
            "scores": [
                (self.link(9), self.choice(points), self.choice(dates))
                for _ in range(120)
            ],
            "daily_facts": self.with_copies(
                [self.fact(*fact_key) for fact_key in fact_keys]
            ),
            "csv_lines": [(self.key(4), n + 1, self.csv_line()) for n in range(400)],
            "cluster_queues": [("default", 4, 12), ("open", None, 2**31 - 1)],
            "connect_attempts": [self.attempt(n) for n in range(160)],
            "session_records": self.with_copies([self.session(n) for n in range(100)]),
            "statement_records": self.with_copies(
                [self.statement(n) for n in range(700)]
            ),
            "gateway_responses": self.with_copies(
                [self.response(n) for n in range(2000)]
            ),
            "app_logs": self.with_copies(
                [
                    (f"app_{app}", container, line_no, self.choice(LOG_LINES))
                    for app, container, line_no in log_keys
                ]
            ),
            "nation": [(n, f"nation{n % 3}") for n in range(4)],
            "customer": [
                (n, self.link(4), self.pick(None, "A", "a")) for n in range(40)
            ],
            "orders": [
                (
                    n,
                    self.link(40),
                    self.pick(None, 9.75, 100.0),
                    self.choice(order_dates),
                )
                for n in range(150)
            ],
            "events": list(enumerate(props)),
            "file_requests": self.with_copies(
                [self.file_request(n) for n in range(800)]
            ),
        }


def write_tables(output_dir, tables):
    """Write every table in the dataset as Parquet. Tables missing from ``tables`` are empty."""
    for name, ddl in ALL_SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet", row_group_size=100)
    return str(output_dir)


def generate_edge_case_tables(seed=1):
    return _EdgeCaseGenerator(seed).tables()
