"""Build training text from chat logs by replaying each conversation's events and rendering the final messages.

An event log has the columns ``conv_id``, ``turn`` (the position in the conversation that the event applies to),
``seq`` (the event order within the conversation; any sortable type), ``kind``, ``role`` and ``text``:

==============  ===============================================================================
``message``     starts a message with its role and initial text
``delta``       appends streamed text to the turn's latest message
``edit``        replaces that message's text
``regenerate``  replaces that message's text and discards all prior events in later turns
``delete``      removes that message
==============  ===============================================================================

The log is partitioned by conversation and by *part* (a range of turns), so a very long conversation cannot
overload a task. Replay and rendering share a single shuffle of the text and use only built-in expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    first,
    floor,
    length,
    lit,
    min_by,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

# ChatML special tokens. A message is rendered as START, role, newline, text, END, newline.
START, END = "<|im_start|>", "<|im_end|>"

KINDS = ("message", "edit", "regenerate", "delta", "delete")
EVENT_KINDS = 2**63 - 1
PART_KEY = ("conv_id", "part")


def format_chats(
    events: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Convert an event log to ChatML by applying :func:`replay_events`, then :func:`render_messages`."""
    return render_messages(replay_events(events, turns_per_part), trained_role)


def replay_events(events: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Replay an event log and return the final ``role`` and ``text`` of each message.

    Messages are keyed by ``conv_id``, ``part``, ``turn`` and ``message_no``. ``is_whole`` is true if the
    conversation has a single part.

    Events are deduplicated, and those with a null or unknown kind are dropped. Null texts and roles become
    empty strings, a null turn sorts last, a null ``seq`` sorts first, and null ids form one conversation. Ties
    on ``seq`` are broken by kind, in :data:`KINDS` order, then by role and text. A delta or edit with no
    preceding message starts one. Texts are never truncated, and empty input produces no rows.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(EVENT_KINDS))
    normalized = events.filter(col("kind").isin(*KINDS)).select(
        "conv_id",
        floor(turn / turns_per_part).alias("part"),
        turn.alias("turn"),
        struct(
            "seq", array_position(lit(list(KINDS)), col("kind")).alias("precedence")
        ).alias("time"),
        "kind",
        col("role").cast("string"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    turn_window = Window.partitionBy(*PART_KEY, "turn").orderBy("time", "role", "text")
    numbered = _drop_superseded_events(normalized).withColumns(
        {
            "step": row_number().over(turn_window),
            "message_no": count_if(col("kind") == "message").over(turn_window),
            "version": count_if(col("kind") != "delta").over(turn_window),
        }
    )
    messages = numbered.groupBy(*PART_KEY, "turn", "message_no").agg(
        min_by("role", when(col("role").isNotNull(), col("step"))).alias("role"),
        sort_array(collect_list(struct("step", "version", "text"))).alias("pieces"),
        bool_and("is_whole").alias("is_whole"),
        F.max("version").alias("final_version"),
        F.max(when(col("kind") == "delete", col("version"))).alias("deleted_version"),
    )
    text = array_join(
        F.filter("pieces", lambda piece: piece["version"] == col("final_version"))[
            "text"
        ],
        "",
    )
    return messages.filter(
        ~col("final_version").eqNullSafe(col("deleted_version"))
    ).select(
        *PART_KEY,
        "is_whole",
        "turn",
        "message_no",
        coalesce("role", lit("")).alias("role"),
        text.alias("text"),
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render ChatML, returning ``is_whole``, ``formatted`` and ``loss_spans`` for each ``conv_id`` and ``part``.

    Concatenating the parts in order gives the full conversation. Loss spans cover the message bodies of
    ``trained_role``, excluding special tokens, as zero-based, end-exclusive code point offsets within the part.
    Roles and texts are escaped to prevent special token injection.
    """
    header = concat(lit(START), url_encode("role"), lit("\n"))
    footer = f"{END}\n"
    cumulative_window = Window.partitionBy(*PART_KEY).orderBy("turn", "message_no")
    end = F.sum(length("rendered")).over(cumulative_window) - len(footer)
    with_offsets = (
        messages.select(
            *PART_KEY,
            "is_whole",
            "turn",
            "message_no",
            "role",
            escape_special_tokens("text").alias("body"),
        )
        .withColumn("rendered", concat(header, "body", lit(footer)))
        .withColumn("end", end)
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    return with_offsets.groupBy(*PART_KEY).agg(
        bool_and("is_whole").alias("is_whole"),
        array_join(
            sort_array(collect_list(struct("end", "rendered")))["rendered"], ""
        ).alias("formatted"),
        sort_array(collect_list(when(col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
    )


def escape_special_tokens(text: Column | str) -> Column:
    """Insert a backslash inside every ``<|``, adding one more if backslashes already separate the two characters."""
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column | str) -> Column:
    """Reverse :func:`escape_special_tokens`."""
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")


def parse_messages(formatted: Column | str) -> Column:
    """Parse ChatML text into an array of each message's ``role`` and unescaped ``text``."""

    def parse_message(message: Column) -> Column:
        role = substring_index(message, "\n", 1)
        body = substring(
            message, length(role) + 2, length(message) - length(role) - len(END) - 2
        )
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{START}\E"), ""), parse_message)


def extract_trained_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract the unescaped text of each loss span and concatenate the results without a separator."""
    texts = transform(
        loss_spans,
        lambda span: substring(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return array_join(transform(texts, unescape), "")


def summarize_chats(formatted: DataFrame) -> DataFrame:
    """Parse formatted chats and compute per-conversation counts and checksums for validation against the source.

    ``turns_sha256`` hashes each message's role and text, each followed by a newline. ``loss_sha256`` hashes the
    text in the loss spans. Partial SHA-256 digests cannot be combined, so the text of a multi-part conversation
    is collected into one row. Single-part conversations are hashed without shuffling their text.
    """
    serialized = transform(
        "messages",
        lambda message: concat_ws("\n", message["role"], message["text"], lit("")),
    )
    text_columns = {
        "turns": array_join(serialized, ""),
        "loss": extract_trained_text("formatted", "loss_spans"),
    }

    def compute_checksum(name: str) -> Column:
        part_texts = sort_array(
            collect_list(when(~col("is_whole"), struct("part", name)))
        )[name]
        single_part_hash = F.max(when(col("is_whole"), sha2(name, 256)))
        return coalesce(single_part_hash, sha2(array_join(part_texts, ""), 256)).alias(
            f"{name}_sha256"
        )

    parts = formatted.withColumn("messages", parse_messages("formatted")).withColumns(
        text_columns
    )
    return parts.groupBy("conv_id").agg(
        F.sum(size("messages")).alias("n_turns"),
        compute_checksum("turns"),
        F.sum(length("loss")).alias("loss_chars"),
        compute_checksum("loss"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )


def _drop_superseded_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and drop those superseded by a subsequent regeneration of an earlier turn.

    The latest regeneration in preceding parts is computed from one summary row per part. For multi-part
    conversations, it is unioned with each part's events as a sentinel row with a null turn, which sorts first.
    """
    latest_regeneration = F.max(when(col("kind") == "regenerate", col("time")))
    conv_window = Window.partitionBy("conv_id")
    prior_parts_window = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sentinel_rows = (
        events.groupBy(*PART_KEY)
        .agg(latest_regeneration.alias("latest"))
        .withColumns(
            {
                "time": F.max("latest").over(prior_parts_window),
                "parts": count("*").over(conv_window),
            }
        )
        .filter(col("parts") > 1)
        .select(*PART_KEY, "time", lit("regenerate").alias("kind"))
    )
    # For the first row of a turn, the preceding rows in this window are exactly those of earlier turns.
    part_window = Window.partitionBy(*PART_KEY).orderBy("turn", "time", "role", "text")
    turn_window = Window.partitionBy(*PART_KEY, "turn").orderBy("time", "role", "text")
    return (
        events.unionByName(sentinel_rows, allowMissingColumns=True)
        .repartition(*PART_KEY)
        .distinct()
        .withColumn("is_whole", first("turn").over(part_window).isNotNull())
        .withColumn(
            "rewound_at",
            latest_regeneration.over(
                part_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("rewound_at", first("rewound_at").over(turn_window))
        .filter("turn IS NOT NULL AND (rewound_at IS NULL OR time >= rewound_at)")
    )
