"""Format reply trees as training conversations: one text per selected path, with spans for loss masking."""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    first,
    floor,
    isnull,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duesight.functions.measures import coalesce_zero
from duesight.llm.columns import coalesce_empty
from duesight.llm.reply_trees import MESSAGE_KEYS, find_best_paths
from duesight.operators.ordered import with_running_aggregates, sum_preceding
from duesight.operators.reshape import union_by_name
from duesight.operators.skew import find_hot_keys, apply_per_key
from duesight.sources.storage import materialize, releasing_shuffles

TURNS_PER_PART = 1_000

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, branch int"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as ``turn_start``, the role, a newline, the text and ``turn_end``.

    In roles and text, a backslash is escaped as ``\0`` and the two markers as ``\1`` and ``\2``. A newline in a role
    is escaped as ``\3``. Every marker in the output therefore comes from the template, so text cannot inject a turn.
    """

    turn_start: str = "<turn>"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        # This format ensures that markers cannot overlap or be produced by escaping.
        well_formed = all(
            re.fullmatch(r"<[^<>\\\n]+>", marker)
            for marker in (self.turn_start, self.turn_end)
        )
        if not well_formed or self.turn_start == self.turn_end:
            raise ValueError(
                "The markers must be two different <names> without backslashes or line breaks"
            )

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (control, f"\\{code}")
            for code, control in enumerate(["\\", self.turn_start, self.turn_end, "\n"])
        ]

    def escape(self, value: Column, is_role: bool = False) -> Column:
        """Escape the control strings in ``value``. Newlines are escaped only in roles."""
        for control, escape in self._escapes():
            if is_role or control != "\n":
                value = replace(value, lit(control), lit(escape))
        return value

    def unescape(self, value: str) -> str:
        """Restore the original role or text from its escaped form."""
        for control, escape in reversed(self._escapes()):
            value = value.replace(escape, control)
        return value

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removesuffix(self.turn_end).partition("\n")
            for turn in formatted.split(self.turn_start)[1:]
        )
        return [(self.unescape(role), self.unescape(text)) for role, _, text in turns]

    def trained_text(
        self, formatted: str, loss_spans: Iterable[Mapping[str, int]]
    ) -> str:
        """Return the concatenated, unescaped text of the loss spans."""
        return "".join(
            self.unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
        )


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert a log of ``conv_id``, ``turn``, ``role`` and ``text`` into one linear reply chain per conversation.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and text.
    """
    df = turns.select(
        "conv_id",
        isnull("turn").alias("unplaced"),
        "turn",
        "role",
        "text",
        lit(1).alias("one"),
    )
    numbered_df = with_running_aggregates(
        df,
        ["conv_id"],
        ["unplaced", "turn", "role", "text"],
        {"earlier": sum_preceding("one")},
    )
    return numbered_df.select(
        "conv_id",
        coalesce_zero("earlier").alias("message_id"),
        (col("earlier") - 1).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def _format_conversation_parts(
    df: DataFrame,
    template: ChatTemplate,
    trained_roles: Collection[str],
    turns_per_part: int,
) -> DataFrame:
    """Format conversation parts from the union of path steps and their messages.

    Steps get their text through a window instead of a join, since a window can reuse partitioning by conversation.
    """
    content = {
        name: first(name, ignorenulls=True).over(Window.partitionBy(*MESSAGE_KEYS))
        for name in ("role", "text")
    }
    role = template.escape(coalesce_empty("role"), is_role=True)
    text = template.escape(coalesce_empty("text"))
    part = floor(col("position") / turns_per_part)
    n_parts = ceil(col("length") / turns_per_part)
    part_keys = ["conv_id", "branch", "path_score", "part", "parts"]
    running_window = (
        Window.partitionBy(*part_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = struct((col("end") - length("text")).alias("start"), "end")
    turns = sort_array(collect_list(struct("position", "turn")))["turn"]
    spans = sort_array(collect_list(when(col("role").isin(*trained_roles), span)))
    return (
        df.withColumns(content)
        .where(col("position").isNotNull())
        .withColumns({"text": text, "part": part, "parts": n_parts})
        .withColumn(
            "turn",
            concat(
                lit(template.turn_start),
                role,
                lit("\n"),
                "text",
                lit(template.turn_end),
            ),
        )
        .withColumn(
            "end", F.sum(length("turn")).over(running_window) - len(template.turn_end)
        )
        .groupBy(*part_keys)
        .agg(array_join(turns, "").alias("formatted"), spans.alias("loss_spans"))
    )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int = 1,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format each tree's top ``branches`` root-to-leaf paths, ranked by :func:`find_best_paths`, as conversations.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. The result has ``conv_id``, ``branch`` (1 is the best), ``path_score``, ``part``, ``parts``, the
    ``formatted`` text and ``loss_spans``: the zero-based ``start`` and ``end`` code point offsets of each message
    text whose role is in ``trained_roles``. A conversation is normally one row (``part`` 0 of 1). Conversations with
    more than ``turns_per_part`` turns are split into parts to bound row size. Trees too large for a single task are
    distributed across tasks.

    Null roles and text are treated as empty strings, and null ids as regular key values. Messages are deduplicated
    by id, keeping the highest-scoring row.
    """
    version = struct("score", "parent_id", "role", "text")
    with releasing_shuffles(messages.sparkSession):
        deduped_df = materialize(
            messages.groupBy(*MESSAGE_KEYS)
            .agg(F.max(version).alias("best"))
            .select(*MESSAGE_KEYS, "best.*")
        )
        path_steps = materialize(find_best_paths(deduped_df, branches))
    return apply_per_key(
        union_by_name([path_steps, deduped_df.select(*MESSAGE_KEYS, "role", "text")]),
        "conv_id",
        lambda df, _: _format_conversation_parts(
            df, template, trained_roles, turns_per_part
        ),
        find_hot_keys(deduped_df, ["conv_id"]),
    )


def compute_conversation_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations as a trainer would, and return their sizes and SHA-256 digests for auditing.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_sha256`` hashes the text
    in the loss spans. Hashing is sequential, so a conversation's parts are streamed in order.
    Only multi-part conversations require a shuffle.
    """
    schema = StructType(
        [
            conversations.schema.toNullable()["conv_id"],
            *StructType.fromDDL(_DIGEST_SCHEMA),
        ]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def compute_digest(conversation_key: tuple, parts: Iterator[dict]) -> tuple:
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for formatted, spans in map(itemgetter("formatted", "loss_spans"), parts):
            turns, loss_text = template.parse(formatted), template.trained_text(
                formatted, spans
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        conv_id, branch = conversation_key
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
            branch,
        )

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = starmap(
            compute_digest, groupby(parts, itemgetter("conv_id", "branch"))
        )
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    single_part_df = conversations.where(col("parts") == 1)
    multi_part_df = conversations.where(col("parts") > 1)
    sorted_df = multi_part_df.repartition("conv_id", "branch").sortWithinPartitions(
        "conv_id", "branch", "part"
    )
    return union_by_name(
        df.mapInArrow(hash_conversations, schema) for df in (single_part_df, sorted_df)
    )
