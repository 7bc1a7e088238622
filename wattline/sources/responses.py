"""Classify price service responses and parse the hourly entries in their JSON bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    from_json,
    inline_outer,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    to_json,
    transform,
    translate,
    when,
)

from wattline.functions.parsing import (
    first_failed_check,
    parse_date,
    parse_integer,
    parse_number,
)
from wattline.functions.times import day_of, hour_start
from wattline.schemas import PRICES, RAW_PRICES

OUTCOMES = ("data", "no_data", "no_content", "rejected", "failed")

# The day on which daylight saving time ends has 25 hours.
_MAX_HOUR = 25

# Response body schema. Leaf fields are read as strings because numbers may be quoted or unquoted.
_ENTRY_SCHEMA = (
    "struct<fecha: string, hora: string,"
    " pml: string, pml_ene: string, pml_per: string, pml_cng: string>"
)
_NODE_SCHEMA_TEMPLATE = "struct<clv_nodo: string, Valores: array<{entry}>>"
_BODY_SCHEMA_TEMPLATE = "struct<status: string, Resultados: array<{node}>>"

_RESPONSE_COLUMNS = (
    "response_id",
    "request_id",
    "process",
    "chunk_start",
    "chunk_end",
    "http_status",
    "fecha_extraccion",
)


def _parse_body_with_envelope(node_type: str) -> Column:
    """Parse the body in an envelope whose trailing sentinel field is set only for well-formed JSON.

    Without the envelope, `from_json` ignores any content after the first value.
    """
    envelope_json = concat(lit('{"body":'), col("body"), lit(',"whole":true}'))
    schema = f"body {_BODY_SCHEMA_TEMPLATE.format(node=node_type)}, whole boolean, misfit string"
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "misfit"}
    return from_json(envelope_json, schema, options)


def _parse_nodes_individually(raw_nodes: Column) -> Column:
    """Parse each node and entry separately, so that a malformed one does not affect the others."""
    nodes = transform(
        raw_nodes,
        lambda text: from_json(text, _NODE_SCHEMA_TEMPLATE.format(entry="string")),
    )
    return transform(
        nodes,
        lambda node: node.withField(
            "Valores",
            transform(node["Valores"], lambda text: from_json(text, _ENTRY_SCHEMA)),
        ),
    )


def _classify_outcome(envelope: Column) -> Column:
    status = col("http_status")
    is_parsed = (status == 200) & envelope["whole"] & envelope["body"].isNotNull()
    return (
        when(is_parsed & (envelope["body"]["status"] == "OK"), "data")
        .when(is_parsed, "no_data")
        .when(status == 204, "no_content")
        .when(status == 400, "rejected")
        .otherwise("failed")
    )


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add each one's `outcome` and, if it has data, its parsed `nodes`.

    Bodies that match the schema are parsed once. Only the rest use the slower per-node fallback.
    """
    is_malformed = col("typed.misfit").isNotNull()
    nodes = when(
        is_malformed, _parse_nodes_individually(col("loose.body.Resultados"))
    ).otherwise(col("typed.body.Resultados"))
    outcome = when(is_malformed, _classify_outcome(col("loose"))).otherwise(
        _classify_outcome(col("typed"))
    )
    return (
        responses.dropDuplicates(["response_id"])
        .withColumn(
            "typed",
            _parse_body_with_envelope(
                _NODE_SCHEMA_TEMPLATE.format(entry=_ENTRY_SCHEMA)
            ),
        )
        .withColumn("loose", when(is_malformed, _parse_body_with_envelope("string")))
        .withColumn("outcome", outcome)
        .withColumn("nodes", when(col("outcome") == "data", nodes))
        .drop("typed", "loose")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into one typed row per hourly entry, with at least one row per response.

    `valid` is true for a valid entry, false for an invalid one and null for a row with no entry.
    Invalid entries and failed responses include a `reason` and their original `content`.
    """
    is_failed = col("outcome") == "failed"
    passthrough_columns = (*_RESPONSE_COLUMNS, "outcome", "failed_body")
    entries = (
        parse_response_bodies(responses)
        .withColumn("failed_body", when(is_failed, col("body")))
        .select(*passthrough_columns, inline_outer("nodes").alias("node_id", "entries"))
        .select(
            *passthrough_columns,
            "node_id",
            posexplode_outer("entries").alias("position", "entry"),
        )
    )
    hour = parse_integer(col("entry.hora"))
    typed_entries = entries.withColumns(
        {
            "fecha": col("entry.fecha"),
            "day": parse_date(col("entry.fecha")),
            "hora": when(hour.between(1, _MAX_HOUR), hour),
            **{name: parse_number(col(f"entry.{name}")) for name in PRICES},
        }
    )
    entry_error = first_failed_check(
        {
            "missing node": col("node_id").isNull(),
            "invalid fecha": col("day").isNull(),
            **{f"invalid {name}": col(name).isNull() for name in ("hora", *PRICES)},
        }
    )
    is_entry = col("position").isNotNull()
    validated_entries = typed_entries.withColumn(
        "reason", when(is_entry, entry_error).when(is_failed, _failure_reason())
    )
    is_invalid = is_entry & col("reason").isNotNull()
    return validated_entries.select(
        *_RESPONSE_COLUMNS,
        "outcome",
        "node_id",
        "fecha",
        "hora",
        *PRICES,
        hour_start(col("day"), col("hora")).alias("ts"),
        when(is_entry, col("reason").isNull()).alias("valid"),
        "reason",
        when(is_invalid, to_json("entry"))
        .otherwise(col("failed_body"))
        .alias("content"),
    )


def _failure_reason() -> Column:
    status = col("http_status")
    return (
        when(status.isNull(), "no answer")
        .when(status == 200, "unreadable body")
        .otherwise(format_string("HTTP %d", status))
    )


def valid_prices(parsed: DataFrame) -> DataFrame:
    """Return the valid entries as raw price rows, keeping duplicates and all versions."""
    return parsed.filter("valid").select(*RAW_PRICES.names)


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return failed responses and invalid entries, with the reason and original content."""
    columns = ("response_id", "request_id", "process", "node_id", "reason", "content")
    return parsed.filter(col("reason").isNotNull()).select(*columns)


def count_rejected_records(parsed: DataFrame) -> DataFrame:
    """Count rejected records by market, fetch date, `kind` and `reason` code."""
    reason = col("reason")
    reason_code = (
        when(reason == "no answer", "timeout")
        .when(reason == "missing node", "bad_clv_nodo")
        .otherwise(
            translate(lower(regexp_replace(reason, "^invalid", "bad")), " ", "_")
        )
    )
    kind = when(col("outcome") == "failed", "response").otherwise("entry")
    fetch_date = day_of("fecha_extraccion").alias("fetch_date")
    return (
        parsed.filter(reason.isNotNull())
        .groupBy("process", fetch_date, kind.alias("kind"), reason_code.alias("reason"))
        .agg(count("*").alias("n"), count_distinct("response_id").alias("n_responses"))
    )


def summarize_response_outcomes(parsed: DataFrame) -> DataFrame:
    """Return one row per response with its outcome and counts of valid and invalid entries."""
    return parsed.groupBy(*_RESPONSE_COLUMNS, "outcome").agg(
        count_if("valid").alias("n_valid"), count_if(~col("valid")).alias("n_invalid")
    )
