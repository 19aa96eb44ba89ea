import json
import random
from datetime import date

from pyspark.sql.functions import array

from gatehouse.operators.payloads import decode_json, encode_json, json_object
from gatehouse.plans.inspection import PlanReport
from gatehouse.sources.local import create_local_dataframe

SCHEMA = "id bigint, state string, output struct<status string>, log array<string>"


def decode(spark, payloads):
    decoded_df = decode_json(
        create_local_dataframe(spark, zip(payloads), "body string"), "body", SCHEMA
    )
    return [tuple(row) for row in decoded_df.collect()]


def by_the_standard(text):
    """Return the expected (body, status, record), using Python's JSON parser as the reference."""

    def value_or_none(value, expected_type):
        return value if type(value) is expected_type else None

    if not (text or "").strip("\n"):
        return text, "empty", None
    try:
        parsed = json.loads(text, parse_constant=int)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return text, "malformed", None
    record_id = value_or_none(parsed.get("id"), int)
    output = value_or_none(parsed.get("output"), dict)
    log = value_or_none(parsed.get("log"), list)
    record = (
        record_id if record_id is not None and -(2**63) <= record_id < 2**63 else None,
        value_or_none(parsed.get("state"), str),
        None if output is None else (value_or_none(output.get("status"), str),),
        None if log is None else [value_or_none(line, str) for line in log],
    )
    return text, "ok", record


def test_edge_case_payloads_match_reference_parser(spark):
    # Synthetic payloads, most of them deliberately invalid.
    payloads = [
        None,
        "",
        "\n\n",
        " ",
        "\r\n",
        "{}",
        " {}\r\n\t",
        "{bad",
        "null",
        "5",
        '"a"',
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},",
        "{'id':1}",
        '{"id":NaN}',
        '{"id":1,}',
        '{"id":01}',
        '{"a":"\\x"}',
        '{"a":"\t"}',
        '{"a":1}//',
        "\ufeff{}",
        '{"id":1,"id":2}',
        '{"ID":1}',
        '{"id":1.0}',
        '{"id":1e2}',
        '{"id":"1"}',
        '{"id":""}',
        '{"id":9223372036854775807}',
        '{"id":9223372036854775808,"state":"x"}',
        '{"state":"\\u00e9\\n\\"\\ud83d\\ude00"}',
        '{"state":"true"}',
        '{"state":true}',
        '{"state":1e999}',
        '{"state":"{}"}',
        '{"st\\u0061te":"escaped name"}',
        '{"x":{"state":"nested"}}',
    ]
    assert decode(spark, payloads) == list(map(by_the_standard, payloads))


def test_random_payloads_match_reference_parser(spark):
    # Generate payloads with values of every JSON type and duplicate keys at every nesting level.
    # Half of them have a single character deleted or replaced.
    rng = random.Random(3)
    scalars = [
        None,
        True,
        0,
        -7,
        1.5,
        2**70,
        "",
        "idle",
        "12",
        "false",
        "[x]",
        "é\n",
        "'",
        '":\\',
    ]

    def generate_value(depth):
        kind = rng.randrange(4 if depth else 2)
        if kind == 2:
            return f"[{', '.join(generate_value(depth - 1) for _ in range(rng.randrange(3)))}]"
        return (
            generate_object(depth - 1) if kind == 3 else json.dumps(rng.choice(scalars))
        )

    def generate_object(depth):
        keys = rng.sample(["id", "state", "output", "status", "log"], rng.randrange(6))
        keys += keys[: rng.random() < 0.2]
        return (
            "{" + ", ".join(f'"{key}" : {generate_value(depth)}' for key in keys) + "}"
        )

    def corrupt(text):
        index = rng.randrange(len(text))
        return (
            text[:index] + rng.choice(["", '"', "}", "]", ",", " "]) + text[index + 1 :]
        )

    payloads = [generate_object(2) for _ in range(1500)]
    payloads += list(map(corrupt, payloads))
    assert decode(spark, payloads) == list(map(by_the_standard, payloads))


def test_decodes_variant_field_with_duplicate_sibling_keys(spark):
    df = create_local_dataframe(
        spark, [('{"n":1,"n":2,"v":{"a":["x",1]}}',)], "body string"
    )
    record = decode_json(df, "body", "n int, v variant").first().record
    assert (record.n, record.v.toPython()) == (2, {"a": ["x", 1]})


def test_filters_do_not_reparse_json(spark):
    decoded_df = decode_json(
        spark.range(1).selectExpr("string(id) AS body"), "body", SCHEMA
    )
    filtered_df = decoded_df.filter("record.id = 1 AND record.state = 'idle'").select(
        "record.*"
    )
    parse_counts = [
        PlanReport.of(df).text.count("parseJson") for df in (decoded_df, filtered_df)
    ]
    assert parse_counts[0] == parse_counts[1] > 0


def test_decodes_array_of_structs_with_mixed_types(spark):
    body = '{"a":[{"x":1,"on":true},5,{"x":2.5e0,"on":"true","day":"2024-01-01"},{"x":"1"}]}'
    df = create_local_dataframe(spark, [(body,)], "body string")
    decoded_df = decode_json(
        df, "body", "a array<struct<x double, on boolean, day date>>"
    )
    assert decoded_df.first().record.a == [
        (1.0, True, None),
        None,
        (2.5, None, date(2024, 1, 1)),
        (None, None, None),
    ]


def test_decodes_two_json_columns_independently(spark):
    df = decode_json(
        create_local_dataframe(spark, [("{}", "x")], "a string, b string"), "a", "k int"
    )
    row = decode_json(df, "b", "k int", into="b_record", status="b_status").first()
    assert (row.decode_status, row.b_status) == ("ok", "malformed")


def test_encoding_is_compact_ordered_and_drops_nulls(spark):
    df = create_local_dataframe(
        spark, [('é/"\\\n\x1f\x7f', None, 2)], "a string, b string, c int"
    )
    body = encode_json(
        {"z": "a", "b": "b", "in.ner": json_object({"b": "b"}), "c": array("c")}
    )
    assert (
        df.select(body).first()[0]
        == '{"z":"é/\\"\\\\\\n\\u001F\x7f","in.ner":{},"c":[2]}'
    )
