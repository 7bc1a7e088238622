"""Queries that run each corpus operator on a full table, given a session and a data directory.

The directory holds `documents`, `pages`, `benchmark`, `labels` and `conversations` as Parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    format_string,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wattline.functions.numeric import integer_divide
from wattline.llm import (
    alignment,
    bpe,
    chat,
    decontamination,
    host_quality,
    line_dedup,
    periodic_runs,
    pieces,
    pii,
    quality_classifier,
    simhash,
    url_filter,
    warc,
)
from wattline.llm.bpe_model import load_bpe
from wattline.llm.piece_model import load_model
from wattline.llm.pii_candidates import STRICT_KINDS
from wattline.llm.pii_examples import generate_synthetic_examples
from wattline.sources.folders import UniqueFolder, Location, get_checkpoint_folder

# URL filter rules as (verdict, host, path) tuples.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MIN_QUALITY_SCORE = 0.3

# The length bucket is the only metadata feature: language and source must not bias the score.
_QUALITY_SETTINGS = quality_classifier.ClassifierSettings(
    metadata=("floor(log2(length(text)))",)
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (Location(spark, data_dir) / f"{name}.parquet").required()
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    verdicts_df = url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups_df = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives and read back each page's record metadata."""
    folder = UniqueFolder(get_checkpoint_folder(spark), "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder.path)
    folder.remove_at_exit()
    records_df = warc.resolve_revisits(
        warc.read_records(spark, folder.path, with_payloads=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and verdict, using `source` as the host."""
    return host_quality.evaluate_documents(
        read_table(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host", "host_failure_rate", "host_blocked"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict match counts by kind, strict match hash and serialized spans."""
    documents = read_table(spark, data_dir, "documents")
    detector = pii.fit_detector(generate_synthetic_examples(documents))
    strict_spans = F.filter("spans", lambda span: span["probability"].isNull())

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return pii.detect_pii(documents, detector).select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = pieces.encode(
        read_table(spark, data_dir, "documents"), load_model(model_path)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def chat_digests(
    turns: DataFrame, turns_per_part: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Format conversations, then hash the turns and loss span text parsed from the result.

    Long conversations are parsed in parts. The resulting strings are concatenated into one row
    before hashing, because a SHA-256 digest cannot be computed from the digests of its parts.
    """
    formatted_df = chat.format_conversations(turns, turns_per_part=turns_per_part)
    line_break = lit("\n")
    lines = transform(
        "turns", lambda t: concat(t["role"], line_break, t["text"], line_break)
    )
    parsed_turns = chat.parse_turns(col("text"), col("continued_role"))
    parts_df = formatted_df.withColumn("turns", parsed_turns).select(
        *("conv_id", "part", "is_whole"),
        size("turns").cast("long").alias("n_turns"),
        length("text").cast("long").alias("formatted_chars"),
        array_join(lines, "").alias("said"),
        array_join(
            chat.extract_loss_span_texts(col("text"), col("loss_spans")), ""
        ).alias("loss"),
    )

    def concat_parts(name: str) -> Column:
        return array_join(sort_array(collect_list(struct("part", name)))[name], "")

    multipart_groups = parts_df.filter(~col("is_whole")).groupBy("conv_id")
    merged_df = multipart_groups.agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(concat_parts(name).alias(name) for name in ("said", "loss")),
    )
    return merged_df.unionByName(
        parts_df.filter("is_whole").drop("part", "is_whole")
    ).select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and return each document's text and line counts."""
    deduplicated_df = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_removed_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return quality_classifier.score_quality(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.encode(documents, load_bpe(model_path), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    bpe_path: str | None = None,
    pieces_path: str | None = None,
) -> DataFrame:
    """Return each document's BPE-to-SentencePiece alignment and link frequency statistics."""
    tokenizers = alignment.Tokenizers(load_bpe(bpe_path), load_model(pieces_path))
    aligned_df = alignment.align_corpus(
        read_table(spark, data_dir, "documents"), tokenizers
    )
    return aligned_df.select(
        *("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"),
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
        "n_group_links",
    )


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and hashes of its runs and collapsed text.

    Ties for the longest periodic run are broken by earliest start, then by shortest period.
    """
    longest_position = array_position("runs.length", array_max("runs.length")).cast(
        "int"
    )
    longest_run = get("runs", longest_position - 1)
    lines = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    return periodic_runs.find_runs(documents).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in ("start", "length", "period")),
        integer_divide(1000 * longest_run["length"], longest_run["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def train_quality_model(
    documents: DataFrame, labels: DataFrame
) -> quality_classifier.QualityModel:
    """Train on about 80% of the `quality` labels, holding out the rest for evaluation."""
    train_df = labels.filter(~_is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return quality_classifier.fit_quality_model(documents, train_df, _QUALITY_SETTINGS)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
