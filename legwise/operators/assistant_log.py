"""Audits of the question-to-SQL assistant's request log.

The assistant's per-request checks (read-only SQL guard, rule tags, secret
redaction, question normalisation) are re-expressed as column expressions, so
a whole log is audited in one distributed pass with Spark's regex functions.
Retried requests appear twice in the log with identical rows; every audit
keeps one row per request id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwise.config import DEFAULT, FORBIDDEN_SQL_WORDS, REDACTED, SQL_RULE_PATTERNS, Params

_WS_EDGES = r"(?U)^\s+|\s+$"


def one_per_request(requests: DataFrame) -> DataFrame:
    """One row per request id (retries log identical rows)."""
    return requests.dropDuplicates(["request_id"])


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _WS_EDGES, "")


def with_guard(df: DataFrame, sql_col: str = "generated_sql", row_limit: int = 500) -> DataFrame:
    """Add the read-only guard's verdict for a column of SQL texts:
    ``accepted``, ``reason``, ``forbidden`` and ``normalized_sql``.

    Steps, in order: trim; drop a markdown fence (with an optional ``sql``
    tag); drop one trailing ``;``; then the first failing test gives the
    reason: ``multiple_statements`` (a ``;`` remains), ``not_read_only`` (no
    leading SELECT/WITH), ``forbidden_word`` (a whole write or admin word),
    ``system_catalog``; otherwise ``ok``, with a trailing ``LIMIT n`` capped
    to ``row_limit`` or ``LIMIT row_limit`` appended on a new line.

    Each step is its own column, so the normalised text is computed once and
    not repeated inside every later expression.
    """
    sql = F.col(sql_col)
    t0 = _strip(sql)
    unfenced = _strip(F.regexp_replace(F.regexp_replace(F.col("_g0"), r"(?i)^```(?:sql)?\s*", ""), r"\s*```$", ""))
    words = "|".join(FORBIDDEN_SQL_WORDS)
    limit_re = r"(?i)\bLIMIT\s+(\d+)\s*$"
    staged = (
        df.withColumn("_g0", t0)
        .withColumn("_g1", F.when(F.col("_g0").startswith("```"), unfenced).otherwise(F.col("_g0")))
        .withColumn("_g", F.when(F.col("_g1").endswith(";"), _strip(F.regexp_replace("_g1", r";$", ""))).otherwise(F.col("_g1")))
        .withColumn("_fw", F.regexp_extract("_g", rf"(?i)\b({words})\b", 1))
        .withColumn("_lim", F.regexp_extract("_g", limit_re, 1))
    )
    t = F.col("_g")
    reason = (
        F.when(sql.isNull(), F.lit("no_sql"))
        .when(t.contains(";"), F.lit("multiple_statements"))
        .when(~t.rlike(r"(?i)^(SELECT|WITH)\b"), F.lit("not_read_only"))
        .when(F.col("_fw") != "", F.lit("forbidden_word"))
        .when(t.rlike(r"(?i)(\binformation_schema\b|\bsystem\.)"), F.lit("system_catalog"))
        .otherwise(F.lit("ok"))
    )
    too_big = F.coalesce(F.col("_lim").try_cast("decimal(38,0)") > F.lit(row_limit), F.lit(True))
    limited = (
        F.when(F.col("_lim") == "", F.concat(t, F.lit(f"\nLIMIT {row_limit}")))
        .when(too_big, F.regexp_replace(t, limit_re, f"LIMIT {row_limit}"))
        .otherwise(t)
    )
    return (
        staged.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason") == "ok")
        .withColumn("forbidden", F.when(F.col("reason") == "forbidden_word", F.col("_fw")))
        .withColumn("normalized_sql", F.when(F.col("reason") == "ok", limited))
        .drop("_g0", "_g1", "_g", "_fw", "_lim")
    )


def sql_guard_audit(requests: DataFrame, params: Params = DEFAULT) -> DataFrame:
    r = one_per_request(requests).select("request_id", "generated_sql")
    return with_guard(r, "generated_sql", params.sql_row_limit).select(
        "request_id", "accepted", "reason", "forbidden", "normalized_sql"
    )


def sql_guard_reason_counts(audit: DataFrame) -> DataFrame:
    """Requests per verdict reason and their share of all audited requests.
    The audit holds one row per request, so plain counts (aggregated before
    the shuffle) are counts of distinct requests."""
    per = audit.groupBy("reason").agg(F.count(F.lit(1)).alias("requests"))
    total = audit.agg(F.count(F.lit(1)).alias("total"))
    return per.crossJoin(F.broadcast(total)).select(
        "reason", (F.col("reason") == "ok").alias("accepted"), "requests",
        (F.col("requests") / F.col("total")).alias("share"),
    )


def sql_rule_tags(requests: DataFrame) -> DataFrame:
    """Requests whose SQL applies each business rule (recognised by column
    names), all rules listed even when no request uses them. One pass over
    the log computes every rule's count; the seven counts become rows."""
    r = one_per_request(requests.where(F.col("generated_sql").isNotNull()))
    counts = r.agg(
        *[F.count(F.when(F.col("generated_sql").rlike("(?i)" + pat), 1)).alias(rule) for rule, pat in SQL_RULE_PATTERNS]
    )
    rows = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("requests")) for rule, _ in SQL_RULE_PATTERNS]))
    return counts.select(rows.alias("r")).select("r.rule", "r.requests")


def secret_list(service_keys: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row holding the secrets to hide, in key-name order. Secrets are the
    configured key values with at least ``secret_min_len`` characters."""
    s = service_keys.where(F.length("key_value") >= params.secret_min_len)
    return s.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("key_name", "key_value"))), lambda x: x["key_value"]).alias("secrets")
    )


def redact(text: Column, secrets: Column) -> Column:
    """Struct(redacted, replacements): each secret replaced in turn by the
    redaction mark; replacements counts non-overlapping occurrences."""
    start = F.struct(text.alias("t"), F.lit(0).alias("n"))

    def step(acc, s):
        hits = F.when(F.length(s) > 0, (F.length(acc["t"]) - F.length(F.replace(acc["t"], s, F.lit("")))) / F.length(s)).otherwise(0)
        return F.struct(F.replace(acc["t"], s, F.lit(REDACTED)).alias("t"), (acc["n"] + hits.cast("int")).alias("n"))

    return F.aggregate(secrets, start, step)


def secret_redaction(requests: DataFrame, service_keys: DataFrame, params: Params = DEFAULT, secrets_at_once: int = 10_000) -> DataFrame:
    """Error texts with configured secret values hidden.

    Secrets are replaced in key-name order. They are broadcast in pieces of
    ``secrets_at_once`` keys, applied one after the other, so any number works.
    """
    pieces = max(1, -(-service_keys.count() // secrets_at_once))
    order = Window.orderBy("key_name", "key_value")
    numbered = service_keys.withColumn("piece", F.floor((F.row_number().over(order) - 1) / secrets_at_once))
    out = one_per_request(requests.where(F.col("error_text").isNotNull())).select(
        "request_id", F.col("error_text").alias("redacted"), F.lit(0).alias("replacements")
    )
    for piece in range(pieces):
        secrets = secret_list(numbered.where(F.col("piece") == piece), params)
        hidden = redact(F.col("redacted"), F.coalesce(F.col("secrets"), F.array().cast("array<string>")))
        out = out.crossJoin(F.broadcast(secrets)).select("request_id", "replacements", hidden.alias("hidden"))
        out = out.select("request_id", F.col("hidden.t").alias("redacted"), (F.col("replacements") + F.col("hidden.n")).alias("replacements"))
    return out


def question_normalisation(requests: DataFrame, params: Params = DEFAULT) -> DataFrame:
    q = F.col("question")
    norm = F.regexp_replace(F.regexp_replace(q, r"(?U)\s+", " "), r"^ | $", "")
    r = one_per_request(requests).select("request_id", "question", norm.alias("normalized"))
    length = F.length("normalized")
    verdict = (
        F.when(F.col("question").isNull(), F.lit("not_text"))
        .when(length < 3, F.lit("too_short"))
        .when(length > params.question_max_len, F.lit("too_long"))
        .otherwise(F.lit("ok"))
    )
    return r.select("request_id", "normalized", length.cast("int").alias("length"), verdict.alias("verdict"))


# ---- answer sentences -----------------------------------------------------------------

def pt_br_number(c: Column, integral: bool) -> Column:
    """Number as Brazilian text: ``.`` between thousands, ``,`` before
    decimals; integers without decimals, other numbers with two unless the
    value is whole."""
    if integral:
        return F.translate(F.format_number(c, 0), ",", ".")
    whole = c == F.floor(c)
    text = F.when(whole, F.format_number(c, 0)).otherwise(F.format_number(c, 2))
    return F.translate(text, ",.", ".,")


def answer_value(c: Column, data_type) -> Column:
    """Text of one result value for an answer sentence."""
    from pyspark.sql import types as T

    if isinstance(data_type, T.BooleanType):
        text = F.when(c, F.lit("sim")).otherwise(F.lit("não"))
    elif isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        text = pt_br_number(c, True)
    elif isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        text = pt_br_number(c.cast("double"), False)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("—"))


def first_row_values(result: DataFrame, order: list[str]) -> DataFrame:
    """The first row of a result (in ``order``) as a map from lower-case
    column name to its answer text. The sort is a bounded top-1."""
    first = result.orderBy(*order).limit(1)
    pairs = []
    for f in result.schema.fields:
        pairs += [F.lit(f.name.lower()), answer_value(F.col(f.name), f.dataType)]
    return first.select(F.create_map(*pairs).alias("values"))


def fill_template(template: Column, values: Column) -> Column:
    """Template with each ``{column}`` marker replaced by that column's text.

    NULL (refused) when the template is empty or has no marker, names a
    column the result does not have, or writes a digit of its own outside
    markers and rule names R1 to R6: numbers may only come from the data.
    """
    marker = r"\{([^{}]+)\}"
    keys = F.transform(F.regexp_extract_all(template, F.lit(marker), 1), lambda m: F.lower(_strip(m)))
    unknown = F.exists(keys, lambda k: ~F.array_contains(F.map_keys(values), k))
    between = F.split(template, marker, -1)
    own = F.regexp_replace(F.array_join(between, ""), r"\bR[1-6]\b", "")
    # A value's text is never searched for markers itself.
    texts = F.concat(F.transform(keys, lambda k: values[k]), F.array(F.lit("")))
    filled = F.array_join(F.zip_with(between, texts, lambda b, t: F.concat(b, t)), "")
    refuse = template.isNull() | (F.size(keys) == 0) | unknown | own.rlike(r"(?U)\d") | values.isNull()
    return F.when(~refuse, filled)


def answer_sentences(templates: DataFrame, result: DataFrame, order: list[str]) -> DataFrame:
    """Fill each template of ``templates`` (request_id, template) from the
    first row of ``result``; ``sentence`` is NULL where the template is
    refused and the caller falls back to listing the rows."""
    values = first_row_values(result, order)
    return templates.crossJoin(F.broadcast(values)).select(
        "request_id", "template", fill_template(F.col("template"), F.col("values")).alias("sentence")
    )


# ---- logged answers -------------------------------------------------------------------

NO_ROWS = "A consulta não retornou nenhuma linha."
FAILED = "O agente não conseguiu responder: "
LISTED_ROWS = 5
ERROR_TEXT_LEN = 300


def cell_text(cell: Column) -> Column:
    """Text of a logged value, which lies in the field of its type."""
    flag = F.when(cell["flag"], "sim").when(~cell["flag"], "não")
    return F.coalesce(flag, pt_br_number(cell["whole"], True), pt_br_number(cell["real"], False), cell["text"], F.lit("—"))


def _values_by_name(names: Column, cells: Column) -> Column:
    """A result row as a map from lower-case column name to text. Of columns with
    the same name the last one counts."""
    lower = F.transform(names, F.lower)
    named = F.transform(F.arrays_zip(lower.alias("name"), cells.alias("cell")), lambda p: F.struct(p["name"], cell_text(p["cell"])))
    last = F.filter(named, lambda p, i: p["name"].isNotNull() & ~F.array_contains(F.slice(lower, i + 2, F.size(lower) + 1), p["name"]))
    return F.map_from_entries(last)


def logged_answer_sentences(answers: DataFrame, result_rows: DataFrame) -> DataFrame:
    """The sentence each logged answer template gives with the first row of the
    request's result; NULL where the template is refused or there is no row."""
    first = result_rows.where("row_no = 1").select("request_id", "cells").dropDuplicates(["request_id"])
    both = answers.select("request_id", "answer_template", "column_names").join(first, "request_id", "left")
    values = F.when(F.col("cells").isNotNull(), _values_by_name(F.col("column_names"), F.col("cells")))
    return both.withColumn("values", values).select("request_id", "answer_template", fill_template(F.col("answer_template"), F.col("values")).alias("sentence"))


def result_listings(answers: DataFrame, result_rows: DataFrame) -> DataFrame:
    """Each request's result as text: the values of a single row, or the number of
    rows and the first five. Only these five are ever brought together."""
    counts = result_rows.groupBy("request_id").agg(F.count_distinct("row_no").alias("n"))
    few = result_rows.where(F.col("row_no") <= LISTED_ROWS).dropDuplicates(["request_id", "row_no"])
    few = few.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("row_no", "cells"))).alias("first_rows"))
    found = answers.select("request_id", "column_names").join(counts, "request_id", "left").join(few, "request_id", "left")

    pairs = lambda row: F.zip_with("column_names", row["cells"], lambda name, cell: F.concat(name, F.lit(": "), cell_text(cell)))
    lines = F.transform("first_rows", lambda row: F.concat(F.lit("\n• "), F.array_join(pairs(row), " · ")))
    many = F.when(F.col("n") > LISTED_ROWS, f". As {LISTED_ROWS} primeiras:").otherwise(":")
    listing = (
        F.when(F.col("n").isNull(), NO_ROWS)
        .when(F.col("n") == 1, F.concat(F.lit("Resultado — "), F.array_join(pairs(F.col("first_rows")[0]), "; "), F.lit(".")))
        .otherwise(F.concat(F.lit("A consulta retornou "), F.col("n").cast("string"), F.lit(" linhas"), many, F.array_join(lines, "")))
    )
    return found.select("request_id", listing.alias("listing"))


def assistant_responses(
    requests: DataFrame, answers: DataFrame, result_rows: DataFrame, service_keys: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """What each logged question was answered: an HTTP ``status`` and a text.

    400: the question was refused; 422: its SQL was refused; 502: no SQL was
    written or it failed, with the error text, secrets hidden; 200: the filled
    sentence, or a listing of the result where the template was refused.
    """
    logged = one_per_request(requests).select("request_id", "generated_sql", "error_text")
    parts = [
        question_normalisation(requests, params).select("request_id", "verdict"),
        sql_guard_audit(requests, params).select("request_id", "accepted"),
        secret_redaction(requests, service_keys, params).select("request_id", "redacted"),
        logged_answer_sentences(answers, result_rows).select("request_id", "sentence", F.lit(True).alias("answered")),
        result_listings(answers, result_rows),
    ]
    for part in parts:
        logged = logged.join(part, "request_id", "left")
    status = (
        F.when(F.col("verdict") != "ok", 400)
        .when(F.col("generated_sql").isNull(), 502)
        .when(~F.col("accepted"), 422)
        .when(F.col("error_text").isNotNull() | F.col("answered").isNull(), 502)
        .otherwise(200)
    )
    error = F.concat(F.lit(FAILED), F.coalesce(F.substring("redacted", 1, ERROR_TEXT_LEN), F.lit("")))
    response = F.when(F.col("status") == 502, error).when(F.col("status") == 200, F.coalesce("sentence", "listing"))
    return logged.withColumn("status", status).select("request_id", "status", response.alias("response"))
