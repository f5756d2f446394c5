"""Audits of the assistant's request log on small hand-built logs."""

import pytest
from pyspark.sql import functions as F

from legwise.operators import assistant_log as A


def requests(spark, rows):
    full = [(i + 1, None, "s", q, sql, err) for i, (q, sql, err) in enumerate(rows)]
    return spark.createDataFrame(
        full, "request_id bigint, received_at timestamp_ntz, session_id string, question string, generated_sql string, error_text string"
    )


# SQL texts below are made up for the test.
GUARD_CASES = [
    ("SELECT * FROM t", True, "ok", None, "SELECT * FROM t\nLIMIT 500"),
    ("  select a from t limit 20 ;  ", True, "ok", None, "select a from t limit 20"),
    ("SELECT a FROM t LIMIT 800", True, "ok", None, "SELECT a FROM t LIMIT 500"),
    ("SELECT a FROM t LIMIT 99999999999999999999999999999999999999999", True, "ok", None, "SELECT a FROM t LIMIT 500"),
    ("SELECT a FROM t LIMIT 10 OFFSET 5", True, "ok", None, "SELECT a FROM t LIMIT 10 OFFSET 5\nLIMIT 500"),
    ("```sql\nSELECT 1\n```", True, "ok", None, "SELECT 1\nLIMIT 500"),
    ("```SQL SELECT 2 LIMIT 3```", True, "ok", None, "SELECT 2 LIMIT 3"),
    ("SELECT 1; SELECT 2", False, "multiple_statements", None, None),
    ("SELECT 1;;", False, "multiple_statements", None, None),
    ("EXPLAIN SELECT 1", False, "not_read_only", None, None),
    ("SELECTED FROM t", False, "not_read_only", None, None),
    ("WITH x AS (SELECT 1) DELETE FROM t", False, "forbidden_word", "DELETE", None),
    ("select * from t where x = 'a' union select drop from u", False, "forbidden_word", "drop", None),
    ("SELECT updated_at, created FROM t", True, "ok", None, "SELECT updated_at, created FROM t\nLIMIT 500"),
    ("SELECT * FROM information_schema.tables", False, "system_catalog", None, None),
    ("SELECT * FROM system.access.audit", False, "system_catalog", None, None),
    ("SELECT * FROM mysystem.t", True, "ok", None, "SELECT * FROM mysystem.t\nLIMIT 500"),
    (None, False, "no_sql", None, None),
]


@pytest.mark.parametrize("sql,accepted,reason,forbidden,normalized", GUARD_CASES)
def test_guard(spark, sql, accepted, reason, forbidden, normalized):
    r = A.sql_guard_audit(requests(spark, [("q", sql, None)])).first()
    assert (r.accepted, r.reason, r.forbidden, r.normalized_sql) == (accepted, reason, forbidden, normalized)


def test_reason_counts_and_retries(spark):
    log = requests(spark, [("q", "SELECT 1", None), ("q", "WITH a AS (SELECT 1) INSERT INTO t SELECT * FROM a", None)])
    log = log.unionByName(log.where("request_id = 1"))  # a retry logs the same row twice
    c = {r.reason: r for r in A.sql_guard_reason_counts(A.sql_guard_audit(log)).collect()}
    assert c["ok"].requests == 1 and c["ok"].accepted and c["ok"].share == 0.5
    assert c["forbidden_word"].requests == 1 and not c["forbidden_word"].accepted


def test_rule_tags_lists_all_rules(spark):
    # Logged SQL made up for the test.
    log = requests(spark, [
        ("q", "select ENTRA_EM_CANCELAMENTO, voo_cancelado_x from t", None),
        ("q", "select percentile_approx(a, .9), dia_atipico from t", None),
        ("q", "select xpercentile from t", None),
    ])
    got = {r.rule: r.requests for r in A.sql_rule_tags(log).collect()}
    assert got == {"R1": 1, "R2": 0, "RAW": 0, "R3": 0, "R4": 0, "R5": 1, "R6": 1}


def test_secret_redaction(spark):
    # Secret values below are made up for the test.
    keys = spark.createDataFrame(
        [("A_KEY", "sk-test-0123456789"), ("B_PIN", "1234"), ("C_EMPTY", ""), ("D_HOST", "host.example.invalid")],
        "key_name string, key_value string",
    )
    log = requests(spark, [
        ("q", None, "auth failed for sk-test-0123456789 at host.example.invalid, retry sk-test-0123456789"),
        ("q", None, "pin 1234 rejected"),
        ("q", None, None),
    ])
    r = {x.request_id: x for x in A.secret_redaction(log, keys).collect()}
    assert set(r) == {1, 2}
    assert r[1].redacted == "auth failed for [oculto] at [oculto], retry [oculto]" and r[1].replacements == 3
    assert r[2].redacted == "pin 1234 rejected" and r[2].replacements == 0
    # More keys than are broadcast at once.
    assert {x.request_id: x for x in A.secret_redaction(log, keys, secrets_at_once=1).collect()} == r


def test_question_normalisation(spark):
    # Questions made up for the test.
    log = requests(spark, [("  Top\t10\n rotas  ", None, None), ("oi", None, None), (None, None, None),
                           ("x" * 501, None, None), ("a b", None, None), (" é ok　", None, None)])
    r = {x.request_id: x for x in A.question_normalisation(log).collect()}
    assert (r[1].normalized, r[1].length, r[1].verdict) == ("Top 10 rotas", 12, "ok")
    assert r[2].verdict == "too_short" and r[3].verdict == "not_text" and r[3].normalized is None
    assert r[4].verdict == "too_long" and r[5].verdict == "ok"
    assert r[6].normalized == "é ok" and r[6].length == 4


def test_answer_sentences(spark):
    result = spark.createDataFrame([(1234567, 35.5, 12.0, True, None, "SBGR")],
                                   "legs bigint, pct double, whole double, ok boolean, missing double, airport string")
    # Templates are made up for the test.
    templates = spark.createDataFrame([
        (1, "Foram {legs} voos em {Airport}, {pct}% pontuais ({whole}, {ok}, {missing})."),
        (2, "Segundo a R2, {legs} voos."),
        (3, "Foram 12 voos."),
        (4, "Voos: {unknown}."),
        (5, "Sem marcadores."),
        (6, None),
    ], "request_id bigint, template string")
    got = {r.request_id: r.sentence for r in A.answer_sentences(templates, result, ["legs"]).collect()}
    assert got[1] == "Foram 1.234.567 voos em SBGR, 35,50% pontuais (12, sim, —)."
    assert got[2] == "Segundo a R2, 1.234.567 voos."
    assert got[3] is None and got[4] is None and got[5] is None and got[6] is None


CELLS = "array<struct<flag: boolean, whole: bigint, real: double, text: string>>"


def test_cell_texts_follow_their_type(spark):
    cells = [(True, None, None, None), (False, None, None, None), (None, 1234567, None, None), (None, None, -1234.5, None),
             (None, None, 2000.0, None), (None, None, None, "x {a}"), (None, None, None, None)]
    row = spark.createDataFrame([(cells,)], f"cells {CELLS}").select(F.transform("cells", A.cell_text)).first()
    assert row[0] == ["sim", "não", "1.234.567", "-1.234,50", "2.000", "x {a}", "—"]


# Templates, results and error texts below are made up for the test.
def test_responses_by_status(spark):
    ok = "SELECT a FROM t"
    log = requests(spark, [
        ("how many legs?", ok, None),            # 1 sentence
        ("how many legs?", ok, None),            # 2 refused template, one row
        ("how many legs?", ok, None),            # 3 refused template, seven rows
        ("how many legs?", ok, None),            # 4 no rows
        ("x", ok, None),                         # 5 question too short
        ("how many legs?", None, "no key made-up-secret here"),  # 6 no SQL
        ("how many legs?", "DROP TABLE t", "late"),              # 7 refused SQL
        ("how many legs?", ok, "y" * 400),       # 8 failed
        ("how many legs?", ok, None),            # 9 never answered
        ("how many legs?", ok, None),            # 10 two rows
    ])
    log = log.union(log.where("request_id = 1"))
    answers = spark.createDataFrame([
        (1, "{ A } of {b}, R2, {a}", ["a", "B"]), (2, "7 of {a}", ["a", "a"]), (3, "{c}", ["a"]), (4, "{a}", ["a"]),
        (5, "{a}", ["a"]), (7, "{a}", ["a"]), (8, "{a}", []), (10, None, ["a"]),
    ], "request_id bigint, answer_template string, column_names array<string>")
    n = lambda x: (None, x, None, None)
    rows = [(1, 1, [n(1500), (None, None, None, "{a}")]), (2, 1, [n(1), n(2)]), (10, 2, [n(4)]), (10, 1, [n(3)]), (10, 1, [n(3)])]
    rows += [(3, i, [n(i)]) for i in (7, 6, 5, 4, 3, 2, 1)]
    results = spark.createDataFrame(rows, f"request_id bigint, row_no bigint, cells {CELLS}")
    keys = spark.createDataFrame([("K", "made-up-secret")], "key_name string, key_value string")
    got = {r.request_id: (r.status, r.response) for r in A.assistant_responses(log, answers, results, keys).collect()}
    assert got == {
        1: (200, "1.500 of {a}, R2, 1.500"),
        2: (200, "Resultado — a: 1; a: 2."),
        3: (200, "A consulta retornou 7 linhas. As 5 primeiras:" + "".join(f"\n• a: {i}" for i in range(1, 6))),
        4: (200, "A consulta não retornou nenhuma linha."),
        5: (400, None),
        6: (502, "O agente não conseguiu responder: no key [oculto] here"),
        7: (422, None),
        8: (502, "O agente não conseguiu responder: " + "y" * 300),
        9: (502, "O agente não conseguiu responder: "),
        10: (200, "A consulta retornou 2 linhas:\n• a: 3\n• a: 4"),
    }


def test_the_last_of_columns_with_one_name_fills_the_sentence(spark):
    answers = spark.createDataFrame([(1, "{a}!", ["a", "A"])], "request_id bigint, answer_template string, column_names array<string>")
    results = spark.createDataFrame([(1, 1, [(None, 1, None, None), (None, 2, None, None)])], f"request_id bigint, row_no bigint, cells {CELLS}")
    assert A.logged_answer_sentences(answers, results).first().sentence == "2!"
