r"""Convert conversations into training examples, one per assistant reply, and parse them back.

A turn is formatted as ``### Assistant: text</turn>`` plus a newline. Within the text, a backslash
is escaped as ``\B``, ``###`` as ``\H`` and ``</turn>`` as ``\E``, so the text cannot open or close
a turn and can always be restored. Roles other than the four standard ones are enclosed in brackets,
with colons escaped as ``\C``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.sizing import get_shuffle_partitions

TRAINED_ROLE = "assistant"

_ROLE_LABELS = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}
_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"
_TEXT_ESCAPES = (("\\", r"\B"), ("###", r"\H"), ("</turn>", r"\E"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, (":", r"\C"))

_EXAMPLES_PER_RUN = 64

# Above this many turns, an expanded conversation exceeds a typical partition and causes skew.
_LONG_TURNS = 1000


def expand_conversations(
    conversations: DataFrame, keep_tail: bool = False
) -> DataFrame:
    """Build one example per assistant turn from ``conv_id``, ``turn``, ``role`` and ``text``.

    An example's ``text`` contains all ``n_turns`` up to and including that reply. The loss mask
    covers only the reply: zero-based code points ``[loss_start, loss_end)``. ``is_last`` marks a
    conversation's longest example. With ``keep_tail``, trailing turns without a reply produce an
    extra example with an empty mask, so no turns are dropped.

    Null texts and roles are treated as empty. Turns are sorted by ``turn`` (nulls last), then role
    and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no examples.

    A conversation's last example contains its full transcript, which must fit in a single value.
    Output is quadratic in conversation length, so very long ones trigger a shuffle to reduce skew.
    """
    turns = conversations.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    ).withColumns(
        {
            "head": _format_turn_header(F.col("role")),
            "body": _escape(F.col("text"), _TEXT_ESCAPES),
        }
    )
    window_spec = "PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text"
    turns_with_offsets = turns.withColumn(
        "written", F.concat("head", "body", F.lit(_CLOSE))
    ).selectExpr(
        "conv_id",
        "written",
        f"bigint(row_number() OVER ({window_spec})) AS n_turns",
        f"int(sum(length(written)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)) AS end",
        f"IF(role = '{TRAINED_ROLE}', length(body), 0) AS trained",
        f"role = '{TRAINED_ROLE}' OR ({keep_tail} AND lead(role) OVER ({window_spec}) IS NULL) AS closes",
    )
    transcripts = aggregate(
        turns_with_offsets,
        ["conv_id"],
        transcript="array_join(sort_array(collect_list(struct(n_turns, written))).written, '')",
        targets="sort_array(collect_list(IF(closes, struct(n_turns, end, trained), NULL)))",
    )
    example_chunks = (
        transcripts.selectExpr("*", "size(targets) AS total")
        .filter("total > 0")
        .selectExpr(
            "*", f"explode(sequence(0, total - 1, {_EXAMPLES_PER_RUN})) AS first"
        )
        .withColumn(
            "targets", F.expr(f"slice(targets, first + 1, {_EXAMPLES_PER_RUN})")
        )
        .withColumn(
            "transcript", F.expr("left(transcript, element_at(targets, -1).end)")
        )
    )
    if (
        not conversations.groupBy("conv_id")
        .count()
        .filter(f"count > {_LONG_TURNS}")
        .isEmpty()
    ):
        example_chunks = example_chunks.repartition(
            get_shuffle_partitions(example_chunks), "conv_id", "first"
        )
    return example_chunks.selectExpr(
        "*", "posexplode(targets) AS (place, target)"
    ).selectExpr(
        "conv_id",
        "first + place AS example",
        "target.n_turns",
        "left(transcript, target.end) AS text",
        f"target.end - {len(_CLOSE)} - target.trained AS loss_start",
        f"target.end - {len(_CLOSE)} AS loss_end",
        "first + place = total - 1 AS is_last",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted transcript into each turn's ``role`` and unescaped ``text``."""

    def parse_turn(formatted_turn: Column) -> Column:
        parts = F.split(F.substr(formatted_turn, F.lit(len(_OPEN) + 1)), _AFTER_ROLE, 2)
        return F.struct(
            _parse_role(parts[0]).alias("role"),
            _unescape(parts[1], _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse_turn)


def extract_trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    loss_text = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    return _unescape(loss_text, _TEXT_ESCAPES)


def audit(examples: DataFrame) -> DataFrame:
    """Parse examples and compute per-conversation counts and checksums to compare with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the training targets in order, and ``formatted_chars``
    counts the code points of all examples.
    """
    parsed_examples = examples.select(
        "conv_id",
        "example",
        F.length("text").alias("chars"),
        extract_trained_text().alias("trained"),
        F.when(F.col("is_last"), parse_turns(F.col("text"))).alias("turns"),
    )
    conversations = aggregate(
        parsed_examples,
        ["conv_id"],
        turns="any_value(turns, true)",
        trained="array_join(sort_array(collect_list(struct(example, trained))).trained, '')",
        formatted_chars="sum(chars)",
    )
    lines_expr = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({lines_expr}, ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def _format_turn_header(role: Column) -> Column:
    standard_labels = (
        F.when(role == name, label) for name, label in _ROLE_LABELS.items()
    )
    custom_label = F.concat(F.lit("["), _escape(role, _ROLE_ESCAPES), F.lit("]"))
    return F.concat(
        F.lit(_OPEN), F.coalesce(*standard_labels, custom_label), F.lit(_AFTER_ROLE)
    )


def _parse_role(label: Column) -> Column:
    standard_roles = (
        F.when(label == role_label, name) for name, role_label in _ROLE_LABELS.items()
    )
    custom_role = F.substr(label, F.lit(2), F.length(label) - 2)
    return F.coalesce(*standard_roles, _unescape(custom_role, _ROLE_ESCAPES))


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text
