"""Format conversations as training texts with a loss mask, and parse them back into turns.

A message consists of `<|im_start|>role`, a newline, its text, `<|im_end|>` and another newline.
Adjacent turns with the same role are merged into one message, separated by `<|im_sep|>`. Any `<|`
in a text is backslash-escaped, so text is never mistaken for a marker and turns round-trip exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    flatten,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from wattline.errors import InvalidInputError
from wattline.functions.numeric import integer_divide
from wattline.llm.expressions import fold, let, valid_text
from wattline.sources.folders import materialize

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>\n"
TURN_SEPARATOR = "<|im_sep|>"
TURNS_PER_PART = 1000

_BOUNDARY_ROLE_COLUMNS = ("role_before", "role_after")
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_MASK_TYPE = "struct<length: bigint, spans: array<struct<start: bigint, end: bigint>>>"


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the formatted `text`, `n_messages` and `loss_spans` for each `conv_id` and `part`.

    A conversation with up to `turns_per_part` turns produces one row, with `part` 0 and `is_whole`
    true. For longer ones, the same text is split into consecutive parts of that many turns, which
    are formatted in parallel. A part that starts mid-message sets `continued_role`, and each
    message is counted in the part where it starts.

    Loss spans cover the text of each `trained_role` turn, excluding markers. They are 0-based code
    point offsets into the part's text, with an exclusive `end`.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept. Null
    texts and roles are treated as empty, and rows with a null `conv_id` form one conversation.
    Roles are percent-encoded, which leaves standard roles unchanged. Other columns are ignored, and
    empty input returns no rows.
    """
    if turns_per_part < 1:
        raise InvalidInputError("a part needs at least one turn")
    turn = struct(
        isnull("turn").alias("lacks_turn"),
        col("turn"),
        valid_text("role").alias("role"),
        valid_text().alias("text"),
    )
    entries = turns.select("conv_id", inline(array(_build_part_entry(lit(0), turn))))
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_conversations = materialize(
        turn_counts.filter(col("count") > turns_per_part), "long-conversations"
    )
    if long_conversations.isEmpty():
        return _format_parts(entries, trained_role, is_whole=True)

    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    formatted_short = _format_parts(
        entries.join(long_conversations, join_condition, "anti"),
        trained_role,
        is_whole=True,
    )
    long_entries = _assign_parts(
        entries.join(long_conversations, join_condition, "semi"), turns_per_part
    )
    return formatted_short.unionByName(
        _format_parts(long_entries, trained_role, is_whole=False)
    )


def escape(text: Column) -> Column:
    """Insert one extra backslash between `<` and `|`, leaving other backslashes unchanged."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by `escape`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(text: Column, continued_role: Column | None = None) -> Column:
    """Parse a formatted conversation or part into each turn's `role` and original `text`."""
    if continued_role is not None:
        with_header = concat(
            _format_header(continued_role), substr(text, lit(len(TURN_SEPARATOR) + 1))
        )
        text = coalesce(with_header, text)

    def parse_message(header_and_body: Column) -> Column:
        role = url_decode(substr(header_and_body[0], lit(len(MESSAGE_START) + 1)))
        return transform(
            _split_on_marker(header_and_body[1], TURN_SEPARATOR),
            lambda turn_text: struct(
                role.alias("role"), unescape(turn_text).alias("text")
            ),
        )

    messages = array_remove(_split_on_marker(text, MESSAGE_END), "")
    return flatten(
        transform(messages, lambda message: let(split(message, "\n", 2), parse_message))
    )


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span.

    Spans are sliced from UTF-32, whose fixed width allows seeking to an offset without scanning.
    """
    byte_order_mark = lit("\ufeff".encode("utf-32-be"))

    def extract_span(utf32: Column, span: Column) -> Column:
        offset = 4 * span["start"] + 1
        length = 4 * (span["end"] - span["start"])
        span_bytes = substr(utf32, offset.cast("int"), length.cast("int"))
        return unescape(decode(concat(byte_order_mark, span_bytes), "UTF-32"))

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a `part` by position, without collecting a conversation in one task.

    A global sort range-partitions each conversation. Tasks number their rows locally, and only the
    per-range counts are combined to compute each range's offset. The first and last turn of each
    part also emit their role to the adjacent part.
    """
    indexed = df.sort("conv_id", "turn").select(
        struct("conv_id", spark_partition_id().alias("task")).alias("stretch"),
        monotonically_increasing_id().alias("row"),
        "turn",
    )
    indexed = materialize(indexed, "long-turns")
    range_stats = indexed.groupBy("stretch").agg(
        count("*").alias("n"), F.max("row").alias("last")
    )
    running_total = F.sum("n").over(
        Window.partitionBy("stretch.conv_id").orderBy("stretch.task")
    )
    offsets = range_stats.select(
        "stretch", (running_total - 1 - col("last")).alias("shift")
    )
    position = col("row") + col("shift")
    role = col("turn.role")
    part = integer_divide(position, turns_per_part)
    index_in_part = position % turns_per_part
    entries = array(
        _build_part_entry(part, col("turn")),
        when(index_in_part == 0, _build_part_entry(part - 1, role_after=role)),
        when(
            index_in_part == turns_per_part - 1,
            _build_part_entry(part + 1, role_before=role),
        ),
    )
    with_offsets = indexed.join(offsets, "stretch")
    return with_offsets.select("stretch.conv_id", inline(array_compact(entries)))


def _build_part_entry(
    part: Column, turn: Column | None = None, **boundary_roles: Column
) -> Column:
    """Build a struct holding either a turn of a part or the role just before or after that part."""
    roles = (
        lit(boundary_roles.get(name)).cast("string").alias(name)
        for name in _BOUNDARY_ROLE_COLUMNS
    )
    return struct(part.cast("long").alias("part"), lit(turn).alias("turn"), *roles)


def _format_parts(df: DataFrame, trained_role: str, is_whole: bool) -> DataFrame:
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    boundary_roles = (
        get(collect_list(name), 0).alias(name) for name in _BOUNDARY_ROLE_COLUMNS
    )
    grouped = (
        df.groupBy("conv_id", "part")
        .agg(sorted_turns, *boundary_roles)
        .filter(size("turns") > 0)
    )
    is_continuation = col("turns")[0]["role"].eqNullSafe(col("role_before"))
    with_messages = grouped.withColumn("messages", _merge_adjacent_turns(col("turns")))
    with_segments = with_messages.withColumn(
        "segments", _build_segments(col("messages"), trained_role)
    )
    return with_segments.select(
        "conv_id",
        "part",
        lit(is_whole).alias("is_whole"),
        array_join("segments.text", "").alias("text"),
        when(is_continuation, col("role_before")).alias("continued_role"),
        (size("messages") - is_continuation.cast("long")).alias("n_messages"),
        _compute_loss_spans(col("segments")).alias("loss_spans"),
    )


def _format_header(role: Column) -> Column:
    return concat(lit(MESSAGE_START), url_encode(role), lit("\n"))


def _split_on_marker(text: Column, marker: str) -> Column:
    return split(text, rf"\Q{marker}\E")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge adjacent turns with the same role into one message."""

    def build_message(role: Column, texts: Column) -> Column:
        return array(struct(role.alias("role"), texts.alias("texts")))

    def merge_messages(left: Column, right: Column) -> Column:
        last = get(left, size(left) - 1)
        first = get(right, 0)
        merged = concat(
            F.slice(left, 1, size(left) - 1),
            build_message(last["role"], concat(last["texts"], first["texts"])),
            F.slice(right, 2, size(right)),
        )
        return when(last["role"] == first["role"], merged).otherwise(
            concat(left, right)
        )

    turn_messages = transform(
        turns, lambda turn: build_message(turn["role"], array(turn["text"]))
    )
    return fold(turn_messages, array().cast(_MESSAGES_TYPE), merge_messages)


def _build_segments(messages: Column, trained_role: str) -> Column:
    """Return the ordered marker and escaped text segments, each with an `is_trained` flag.

    A message that spans multiple parts gets its header only in the first and its end marker only in
    the last.
    """

    def build_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("is_trained"))

    def build_message_segments(message: Column, index: Column) -> Column:
        role = message["role"]
        is_continuation = (index == 0) & role.eqNullSafe(col("role_before"))
        continues_in_next_part = (index == size(messages) - 1) & role.eqNullSafe(
            col("role_after")
        )
        body = transform(
            message["texts"],
            lambda text, i: array(
                build_segment(
                    when((i == 0) & ~is_continuation, _format_header(role)).otherwise(
                        TURN_SEPARATOR
                    )
                ),
                build_segment(escape(text), role == trained_role),
            ),
        )
        end_marker = build_segment(
            when(continues_in_next_part, "").otherwise(MESSAGE_END)
        )
        return concat(flatten(body), array(end_marker))

    return flatten(transform(messages, build_message_segments))


def _compute_loss_spans(segments: Column) -> Column:
    def build_mask(length: Column, spans: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"))

    def build_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def build_segment_mask(segment: Column) -> Column:
        length = F.length(segment["text"]).cast("long")
        full_span = build_span(lit(0).cast("long"), length)
        return build_mask(
            length, array_repeat(full_span, segment["is_trained"].cast("int"))
        )

    def merge_masks(left: Column, right: Column) -> Column:
        offset = left["length"]
        shifted = transform(
            right["spans"],
            lambda span: build_span(span["start"] + offset, span["end"] + offset),
        )
        return build_mask(offset + right["length"], concat(left["spans"], shifted))

    empty_mask = build_mask(lit(0), array()).cast(_MASK_TYPE)
    return fold(transform(segments, build_segment_mask), empty_mask, merge_masks)[
        "spans"
    ]
