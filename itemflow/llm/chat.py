r"""Expand conversations into fine-tuning examples, one per assistant reply, using only built-in Spark functions.

A turn is formatted as ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. Any of the three markers inside a role
or text is escaped by inserting a backslash after its ``<``, in addition to any already there, so ``</turn>`` becomes
``<\/turn>``. This prevents content from opening or closing a turn. All other text is unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
# Output size is quadratic in conversation length, so long conversations are split into chunks of this many examples.
EXAMPLES_PER_TASK = 512

_MARKER_SUFFIX_PATTERN = r"(\\*+(?:turn|text|/turn)>)"


def escape(text: Column) -> Column:
    """Escape the turn markers in ``text``."""
    return F.regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Unescape the turn markers in ``text``; the exact inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), TEXT_START)
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def trainable_text(formatted: Column, loss_start: Column, loss_end: Column) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substring(formatted, loss_start + 1, loss_end - loss_start))


def _repartition_long_transcripts(transcripts: DataFrame) -> DataFrame:
    """Split the ``cuts`` of long conversations into chunks and repartition them, each with a copy of the transcript."""
    is_long = F.size("cuts") > EXAMPLES_PER_TASK
    chunk_starts = F.sequence(F.lit(1), F.size("cuts"), F.lit(EXAMPLES_PER_TASK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("cuts", start, EXAMPLES_PER_TASK)
    )
    n_partitions = int(
        transcripts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    long_transcripts = (
        transcripts.where(is_long)
        .withColumn("cuts", F.explode(chunks))
        .repartition(n_partitions)
    )
    return transcripts.where(~is_long).unionByName(long_transcripts)


def expand_conversations(
    turns: DataFrame, trainable_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply from ``(conv_id, turn, role, text)`` rows, with all preceding turns as context.

    Each example has ``conv_id``, a zero-based ``example`` index, ``n_turns``, the formatted ``text`` and ``is_last``
    (no turn follows). Its loss mask is the code point range ``[loss_start, loss_end)``, which covers exactly the
    reply's text. With ``keep_unanswered``, a conversation that does not end in a reply gets an extra example with
    all its turns and an empty mask, so no turns are dropped.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.

    Turns are shuffled and formatted once. Prefixes are extracted one at a time after the shuffle, across multiple
    tasks for long conversations. The last example contains the whole conversation, which must fit in a single row.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    conv_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    running_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    formatted = F.concat(
        F.lit(TURN_START),
        escape(F.col("role")),
        F.lit(TEXT_START),
        "body",
        F.lit(TURN_END),
    )
    is_reply = F.col("role") == trainable_role
    ends_example = is_reply | F.col("is_last") if keep_unanswered else is_reply
    turns_with_offsets = (
        turns.select("conv_id", "turn", role, text)
        .withColumns(
            {
                "n_turns": F.count("*").over(running_window),
                "is_last": F.lead("role").over(conv_window).isNull(),
            }
        )
        .withColumn("body", escape(F.col("text")))
        .withColumns(
            {
                "formatted": formatted,
                "loss_chars": F.when(is_reply, F.length("body")).otherwise(0),
            }
        )
        .withColumn("end", F.sum(F.length("formatted")).over(running_window))
        .withColumn("example", F.count_if(ends_example).over(running_window) - 1)
    )
    example_boundary = F.when(
        ends_example, F.struct("example", "n_turns", "is_last", "end", "loss_chars")
    )
    transcripts = turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))["formatted"],
            "",
        ).alias("all"),
        F.sort_array(F.collect_list(example_boundary)).alias("cuts"),
    )
    if (
        not turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > EXAMPLES_PER_TASK)
        .isEmpty()
    ):
        transcripts = _repartition_long_transcripts(transcripts)
    loss_end = F.col("cut.end") - len(TURN_END)
    return transcripts.select("conv_id", "all", F.explode("cuts").alias("cut")).select(
        "conv_id",
        "cut.example",
        "cut.n_turns",
        F.left("all", F.col("cut.end")).alias("text"),
        (loss_end - F.col("cut.loss_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "cut.is_last",
    )
