"""Tests for the SQL policy, query guard, replay and question answering. All statements, questions and model replies are synthetic."""

import json
import time
import uuid
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from millrace import schemas, tables
from millrace.assistant import ask, policy, queries
from millrace.assistant.answers import answer_questions, load_quoting_model
from millrace.assistant.guard import (
    GuardedSession,
    QueryGuard,
    RefusedQueryError,
    first_line,
)
from millrace.assistant.replay import run_statements
from millrace.cdc.decode import ORDERS
from millrace.cdc.state import apply_changes
from millrace.plain_sql import plain_sql
from millrace.storage.warehouse import MissingTableError, Table, Warehouse
from tests.support import (
    assert_same_rows,
    change,
    create_df,
    order,
    make_kafka_record,
    collect_sorted_rows,
    run_sql,
    write_datasets,
)


def test_policy_returns_first_violation_or_statement_with_limit(spark):
    cases = {
        " select updated_at ;\n": "select updated_at LIMIT 100",
        "WITH t AS (SELECT 1) SELECT * FROM t LiMiT\n999999": "WITH t AS (SELECT 1) SELECT * FROM t LiMiT\n999999",
        "select 1 limit 5 offset 2": "select 1 limit 5 offset 2 LIMIT 100",
        "select*from a_limit 5": "select*from a_limit 5 LIMIT 100",
        "select 'éset', '\U0001d400set'": "select 'éset', '\U0001d400set' LIMIT 100",
        "select '\U0001f600Delete'": "forbidden_word",
        "select 1;;": "multiple_or_comment",
        "drop table t -- now": "multiple_or_comment",
        "selected drop": "not_select",
        "       ": "not_select",
        "with;": "length",
        "select " + "1" * 9994: "length",
        None: "length",
    }
    validated_df = policy.validate_statements(
        create_df(spark, "text string", [(text,) for text in cases]), "text"
    )
    assert (
        dict(
            collect_sorted_rows(
                validated_df.selectExpr("text", "coalesce(reason, safe_sql)")
            )
        )
        == cases
    )


@pytest.fixture(scope="module")
def guard(spark):
    warehouse = Warehouse.scratch(spark)
    numbers_df = spark.range(1500).selectExpr("id", "id % 10 AS digit")
    for table_name in ("analytics.numbers", "marts.numbers", "bronze.secrets"):
        Table(warehouse, table_name, "id bigint, digit bigint").replace(numbers_df)
    spark.range(1).createOrReplaceTempView("private_view")
    spark.range(1).createOrReplaceGlobalTempView("shared_view")
    return QueryGuard(spark, time_limit=120)


def test_guard_reports_executed_sql_and_preserves_row_order(guard):
    result = guard.run(
        "select a.id, b.id from numbers a join marts.numbers b on a.id = b.id order by 1 desc;"
    )
    assert result.sql.endswith("desc LIMIT 100") and result.row_count == 100
    assert [tuple(row) for row in result.rows.collect()] == [
        (n, n) for n in range(1499, 1399, -1)
    ]
    assert (
        guard.run(
            "with t as (select 1 as one) select * from t, (values (2), (3))"
        ).row_count
        == 2
    )


@pytest.mark.parametrize(
    ("statement", "reason"),
    [
        ("drop table numbers", "not_select"),
        (
            "with t as (select 1) merge into numbers using t on true when matched then nothing",
            "not_a_query",
        ),
        ("select * from bronze.secrets", "forbidden_table"),
        ("select (select max(id) from bronze.secrets) from numbers", "forbidden_table"),
        (
            "with numbers as (select * from spark_catalog.bronze.secrets) select * from numbers",
            "forbidden_table",
        ),
        (
            "select * from numbers where id in (select id from bronze.secrets analytics)",
            "forbidden_table",
        ),
        ("select * from global_temp.shared_view", "forbidden_table"),
        ("select * from range(10)", "forbidden_table"),
        ("select * from private_view", "unresolved"),
        ("select * from text.`/etc/hostname`", "unresolved"),
        ("select reflect('java.lang.System', 'getenv', 'HOME')", "host_code"),
        (
            "select * from values (`JAVA_method` ('java.lang.System', 'getenv', 'HOME'))",
            "host_code",
        ),
        (
            "select identifier('ref' || 'lect')('java.lang.System', 'getenv', 'HOME')",
            "host_code",
        ),
        ("select transform(id) using 'cat' from numbers", "host_code"),
    ],
)
def test_guard_rejects_unsafe_statements(guard, statement, reason):
    with pytest.raises(RefusedQueryError) as exc_info:
        guard.run(statement)
    assert exc_info.value.reason == reason


def test_guard_allows_blocked_function_names_outside_calls(guard):
    assert (
        guard.run("select id as identifier, (id + 1) as reflect from numbers").row_count
        == 100
    )
    assert (
        guard.run(
            "select id from numbers where string(id) = 'unknown identifier (x)'"
        ).row_count
        == 0
    )


def test_guard_reads_new_writes_and_rejects_view_backing_tables(
    spark, warehouse, guard
):
    orders = tables.orders_current(warehouse)
    mart = Table(warehouse, "marts.copy", "id bigint")
    cdc_events = [
        change("c", after=order(1)),
        change("d", order(1)),
        change("c", after=order(2)),
    ]
    for offset, expected in enumerate([[(1,)], [], [(2,)]]):
        apply_changes(
            create_df(
                spark,
                schemas.RECORD_SCHEMA,
                [make_kafka_record(offset, cdc_events[offset])],
            ),
            ORDERS,
            orders,
        )
        mart.replace(orders.read())
        assert [
            collect_sorted_rows(guard.run(f"select id from {table.name}").rows)
            for table in (orders, mart)
        ] == [expected] * 2
    for backing_table in (orders.base, orders.recent):
        with pytest.raises(RefusedQueryError, match="forbidden_table"):
            guard.run(f"select * from {backing_table.name}")


def test_statement_cannot_read_environment_variables(guard):
    assert collect_sorted_rows(guard.run("select '${env:HOME}'").rows) == [
        ("${env:HOME}",)
    ]


def test_timeout_cancels_query_and_releases_cores(spark, warehouse, guard):
    Table(warehouse, "analytics.many", "id bigint").replace(spark.range(8_000_000))
    start_time = time.monotonic()
    with pytest.raises(TimeoutError):
        QueryGuard(spark, time_limit=1).run(
            "select max(sha1(repeat(string(id), 10000))) from many"
        )
    assert guard.run("select * from numbers").row_count == 100
    assert time.monotonic() - start_time < 20


def test_mart_query_returns_all_rows(spark, data_dir):
    mart_df = queries.guarded_query_run(
        spark, data_dir, "select * from marts.dim_customer_orders limit 1000000"
    )
    assert_same_rows(mart_df, run_sql(data_dir, plain_sql("dim_customer_orders")))


def test_replay_returns_rows_or_error_per_request(spark, guard):
    statements = [
        "select id from numbers order by id desc LIMIT 2",
        "select id from numbers order by id desc limit\n1",
        "select id from numbers order by id LIMIT 1200",
        "select digit, id from numbers where id = 17 LIMIT 100",
        "select digit, id from numbers where id = 99999 LIMIT 100",
        "select digit from numbers where digit = 3 LIMIT 2",
        "select nothing from numbers where id = 1 LIMIT 100",
        "select 1 / digit from numbers LIMIT 1000",
        "select * from bronze.secrets where id = 1 LIMIT 100",
        "select 1 as one union all select 1 LIMIT 5000",
    ]
    results_df = run_statements(
        create_df(spark, "n int, safe_sql string", list(enumerate(statements))), guard
    )
    actual = [[] for _ in statements]
    for row in results_df.orderBy("row_no").collect():
        assert row["row_no"] in (None, len(actual[row["n"]]) + 1)
        actual[row["n"]].append(
            "error" if row["error"] else row["row_json"] and json.loads(row["row_json"])
        )
    assert actual == [
        [{"id": 1499}, {"id": 1498}],
        [{"id": 1499}],
        [{"id": n} for n in range(1200)],
        [{"digit": 7, "id": 17}],
        [None],
        [{"digit": 3}] * 2,
        ["error"],
        ["error"],
        ["error"],
        [{"one": 1}] * 2,
    ]


def group_outcomes_by(results_df, key_column):
    outcomes_by_key = defaultdict(list)
    for key, row_json, error in collect_sorted_rows(
        results_df, key_column, "row_json", "error"
    ):
        outcomes_by_key[key] += filter(None, [row_json, error])
    return {key: sorted(outcome) for key, outcome in outcomes_by_key.items()}


def run_in_isolation(session, statement):
    try:
        json_df = session.prepare(statement).selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))"
        )
        return sorted(row[0] for row in json_df.collect())
    except (RefusedQueryError, PySparkException) as error:
        return [first_line(error)]


def test_replay_isolates_rows_column_names_and_errors_per_request(spark, guard):
    lookups = [
        "select 1, id from numbers where id = 3",
        "select ID, id, Digit from numbers where id=003",
    ]
    lookups += [
        "select * from numbers where id = 4",
        "select true from numbers where id = 5",
    ]
    lookups += [
        "select nothing from numbers where id = 6",
        "select id from numbers where true = 1",
    ]
    statements = [
        f"{lookup} LIMIT {limit}" for lookup in lookups for limit in (0, 1000, 1001)
    ]
    late_failure_sql = (
        "select 1 / (id - 30) from (select id from numbers order by id limit 50)"
    )
    statements += [f"{late_failure_sql} LIMIT {limit}" for limit in (1, 100)]
    actual = group_outcomes_by(
        run_statements(create_df(spark, "safe_sql string", zip(statements)), guard),
        "safe_sql",
    )
    session = guard.connect()
    assert actual == {
        statement: run_in_isolation(session, statement) for statement in statements
    }


@pytest.fixture
def planned(monkeypatch):
    """Record every SQL statement passed to `GuardedSession.prepare`."""
    statements = []
    original_prepare = GuardedSession.prepare
    monkeypatch.setattr(
        GuardedSession,
        "prepare",
        lambda session, sql: statements.append(sql) or original_prepare(session, sql),
    )
    return statements


def replayed(guard, statements):
    """Replay the statements and map each one to its error or ordered result rows."""
    outcomes = {statement: [] for statement in statements}
    result_rows = run_statements(
        create_df(guard.spark, "safe_sql string", zip(statements)), guard
    ).collect()
    for statement, row_no, row_json, error in sorted(
        result_rows, key=lambda row: row["row_no"] or 0
    ):
        if error:
            outcomes[statement] = error
        elif row_json:
            outcomes[statement].append(json.loads(row_json))
            assert row_no == len(outcomes[statement])
    assert len(result_rows) == sum(
        max(len(rows), 1) if isinstance(rows, list) else 1 for rows in outcomes.values()
    )
    return outcomes


def test_statements_differing_only_in_limit_are_planned_once(guard, planned):
    expected = {
        f"select id from numbers order by id desc limit {limit}": [
            {"id": 1499 - n} for n in range(limit)
        ]
        for limit in (0, 1, 9, 10, 11, 99, 100, 1001)
    }
    assert replayed(guard, expected) == expected
    assert len(planned) == 1


def test_statements_differing_only_in_literals_are_batched(
    spark, warehouse, guard, planned
):
    people_df = spark.range(200).selectExpr(
        "nullif('N' || id, 'N10') AS name", "date '2000-01-01' + int(id) AS born"
    )
    Table(warehouse, "analytics.people", "name string, born date").replace(people_df)
    names = sorted(f"N{n}" for n in range(200) if n != 10)
    expected = {}
    for n in range(10, 100):
        expected |= {
            f"select name from people where name like 'N{n}%' limit {n + 2}": [
                {"name": name} for name in names if name.startswith(f"N{n}")
            ],
            f"select digit, count(*) as n from numbers where id >= {n * 20} group by digit limit {n}": [
                {"digit": digit, "n": 150 - 2 * n} for digit in range(10) if n < 75
            ],
            f"with t as (select * from numbers where digit = {n - 10}) select count(*), max(id) from t limit 5": [
                (
                    {"count(1)": 150, "max(id)": 1480 + n}
                    if n < 20
                    else {"count(1)": 0, "max(id)": None}
                )
            ],
            f"select count(*) as n from people p where p.born < '{1950 + n}-01-11' limit 1": [
                {"n": 0 if n < 50 else 10 if n == 50 else 200}
            ],
        }
    expected["select name from people where name like 'N_99%' limit 5"] = [
        {"name": "N199"}
    ]
    fractional_bound_sql = "select digit, count(*) as n from numbers where id >= 1498.5 group by digit limit 5"
    expected[fractional_bound_sql] = [{"digit": 9, "n": 1}]
    invalid_date_sql = (
        "select count(*) as n from people p where p.born < 'soon' limit 1"
    )
    actual = replayed(guard, [*expected, invalid_date_sql])
    assert "CAST_INVALID_INPUT" in actual.pop(invalid_date_sql)
    assert actual == expected
    assert len(planned) < 20


def test_batching_preserves_results_with_failures_and_cte_shadowing(guard):
    division_template = (
        "select 60 div (id - 30) as n from numbers where id = {} limit 9"
    )
    shadowing_template = "with numbers as (select 2.5 as id) select count(*) as n from numbers where id > {} limit 9"
    expected = {
        division_template.format(n): [{"n": int(60 / (n - 30))}]
        for n in range(66)
        if n != 30
    }
    expected |= {shadowing_template.format(n): [{"n": int(n < 3)}] for n in range(66)}
    actual = replayed(guard, [*expected, division_template.format(30)])
    assert "DIVIDE_BY_ZERO" in actual.pop(division_template.format(30))
    assert actual == expected


def test_rejected_template_is_not_replanned_for_each_literal(guard, planned):
    same_error_statements = [
        f"select id from numbers where id = {n} limit 2, 9 LIMIT 100"
        for n in range(995, 1100)
    ]
    same_error_statements += [
        f"select reflect('made.Up{n}', 'run') LIMIT 100" for n in range(100, 200)
    ]
    literal_error_statements = [
        f"select id from numbers where = {literal} LIMIT 100" for literal in (1, 2)
    ]
    literal_error_statements += [
        f"select id from numbers, '{name}' LIMIT 100" for name in "ab"
    ]
    actual = replayed(guard, same_error_statements + literal_error_statements)
    assert len(planned) < 30
    session = guard.connect()
    sample = same_error_statements[::13] + literal_error_statements
    assert [[actual[statement]] for statement in sample] == [
        run_in_isolation(session, sql) for sql in sample
    ]
    assert len({actual[statement] for statement in same_error_statements}) == 3


def test_log_replay_matches_running_each_statement_in_isolation(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    actual = group_outcomes_by(queries.logged_sql_replay(spark, data_dir), "request_id")
    session = QueryGuard(spark).connect()
    accepted_df = queries.sql_policy_screen(spark, data_dir).filter("accepted")
    logged_requests = collect_sorted_rows(accepted_df, "request_id", "safe_sql")
    assert actual == {
        request_id: run_in_isolation(session, statement)
        for request_id, statement in logged_requests
    }


def test_missing_context_index_raises_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="context index"):
        queries.ask_requests_batch(
            spark, write_datasets(tmp_path, questions=[], assistant_requests=[])
        )


def test_returns_answer_or_error_per_question(spark, guard):
    plans = {
        "direct?": {"answer": "From the docs."},
        "count?": {"sql": "select count(*) as n from numbers"},
        "write?": {"sql": "select 1; drop table numbers"},
        "secret?": {"sql": "select * from bronze.secrets"},
        "everything?": {
            "sql": "select id from numbers, (values 1, 2, 3, 4) order by id limit 5000"
        },
        "garbled?": "not an object",
    }

    def stub_model(prompt):
        if "ROWS:" in prompt:
            return load_quoting_model()(prompt)
        assert "SOURCE docs/a.md (documentation):\nabout numbers" in prompt
        return json.dumps(plans[prompt.rpartition("QUESTION: ")[2]])

    question_rows = [
        (n, text, None, [1.0, 0.0])
        for n, text in enumerate([*plans, "unforeseen?", "?"])
    ]
    chunk = ("c", "docs/a.md", "documentation", 0, "about numbers", "hash", [1.0, 1.0])
    questions_df = create_df(spark, schemas.DATASET_SCHEMAS["questions"], question_rows)
    index_df = create_df(spark, schemas.DATASET_SCHEMAS["stored_chunks"], [chunk])
    answers_df = answer_questions(
        questions_df, index_df, lambda: stub_model, guard, dimensions=2
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            answers_df, "question_id", "route", "answer", "error"
        )
    ] == [
        ("direct", "From the docs.", None),
        ("sql", 'The query returned 1 rows, beginning with [{"n": 1500}]', None),
        ("rejected", None, "multiple_or_comment"),
        ("sql", None, "forbidden_table: spark_catalog.bronze.secrets"),
        ("sql", 'The query returned 5000 rows, beginning with [{"id": 0}]', None),
        ("error", None, "the model's plan is not a JSON object"),
        ("error", None, "KeyError('unforeseen?')"),
        ("invalid_question", None, None),
    ]
    largest_result = answers_df.filter("row_count = 5000").first()
    assert largest_result.sql_rows == [f'{{"id":{n // 4}}}' for n in range(5000)]
    assert (largest_result.source_kinds, largest_result.source_distances) == (
        ["documentation"],
        [pytest.approx(1 - 0.5**0.5)],
    )


def test_similar_requests_are_batched_and_duplicates_reuse_answers(
    spark, guard, planned
):
    count_template = "select count(*) as n from numbers where id < {}"
    request_rows = [
        (n, 1, json.dumps({"sql": count_template.format(n % 20)})) for n in range(60)
    ]
    request_rows += [(60, 2, request_rows[0][2]), (61, None, request_rows[0][2])]
    requests_df = create_df(
        spark, "request_id bigint, question_id bigint, model_reply string", request_rows
    )
    question_rows = [
        (1, "how many?", None, [1.0, 0.0]),
        (2, "any at all?", None, [1.0, 0.0]),
    ]
    chunk = ("c", "docs/a.md", "documentation", 0, "about numbers", "hash", [1.0, 1.0])
    questions_df = create_df(spark, schemas.DATASET_SCHEMAS["questions"], question_rows)
    index_df = create_df(spark, schemas.DATASET_SCHEMAS["stored_chunks"], [chunk])

    answers_df = answer_questions(
        questions_df,
        index_df,
        lambda: lambda prompt: uuid.uuid4().hex,
        guard,
        2,
        requests_df,
    )
    rows = answers_df.orderBy("request_id").collect()
    assert [row.sql_rows for row in rows] == [
        [f'{{"n":{n % 20}}}'] for n in range(61)
    ] + [None]
    assert [row.answer for row in rows[:60]] == [row.answer for row in rows[:20]] * 3
    assert len({row.answer for row in rows[:61]}) == 21 and rows[61].answer is None
    assert len(planned) < 5


def test_rejects_plan_whose_sql_is_an_object_with_duplicate_keys(spark):
    routed_df = ask.route_replies(
        create_df(spark, "model_reply string", [('{"sql":{"a":1,"a":2}}',)])
    )
    assert collect_sorted_rows(routed_df, "route", "reason") == [
        ("rejected", "not_select")
    ]


def test_answers_questions_from_text_with_supporting_evidence(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    answers = queries.ask_with_evidence(spark, data_dir).toArrow()
    expected_plans = {
        row["request_id"]: row
        for row in run_sql(data_dir, plain_sql("ask_requests_batch")).to_pylist()
    }
    hits_sql = f"""
        SELECT request_id, list(path ORDER BY hit_rank) FROM ({plain_sql("context_search_from_files")})
        JOIN assistant_requests USING (question_id) GROUP BY ALL"""
    expected_paths = dict(collect_sorted_rows(run_sql(data_dir, hits_sql)))
    session = QueryGuard(spark).connect()
    assert len(answers) == len(expected_plans)
    for row in answers.to_pylist():
        plan = expected_plans[row["request_id"]]
        assert (row["route"], row["safe_sql"]) == (plan["route"], plan["safe_sql"])
        if row["route"] == "invalid_question":
            assert set(list(row.values())[2:]) == {None}
            continue
        assert tuple(row["source_paths"]) == expected_paths.get(row["request_id"], ())
        if row["route"] == "sql":
            outcome = (
                [row["sql_error"]] if row["sql_error"] else sorted(row["sql_rows"])
            )
            assert outcome == run_in_isolation(session, row["safe_sql"])
            assert bool(row["answer"]) != bool(row["sql_error"])
        else:
            assert (row["answer"], row["sql_rows"], row["row_count"]) == (
                plan["answer"],
                None,
                None,
            )
