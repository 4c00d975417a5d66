"""Turning logged conversations into training text. Built-in expressions only.

Chat services often log a conversation anew after every reply, so that a log holds many snapshots, each
the beginning of the next. Training on them all would repeat the early turns again and again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.documents import text_or_empty
from tidemill.operators.scans import OrderedRows
from tidemill.storage import materialize_as_parquet

_PART_KEY = ["conv_id", "part"]
_TURN_ORDER = ["turn", "role", "digest"]
_PREFIX_KEY = ["n_turns", "hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written out. ``markers`` are the control tokens, which no message may imitate."""

    before_role: str
    after_role: str
    after_text: str
    markers: tuple[str, ...] = ()

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.before_role), self._defused(role), F.lit(self.after_role)
        )

    def body(self, text: Column) -> Column:
        return F.concat(self._defused(text), F.lit(self.after_text))

    def _defused(self, text: Column) -> Column:
        for marker in self.markers:
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 10_000,
) -> DataFrame:
    """Render the conversations of ``conv_id, turn, role, text`` that are not the beginning of a longer one.

    Returns ``conv_id, part, n_turns, n_copies, text, loss_spans``. Conversations are compared by the roles
    and texts of their turns in order, and of identical ones the smallest id stays. ``loss_spans`` are the
    characters ``start`` to before ``end`` that ``trained_roles`` wrote, closing marker included. A
    conversation is one row with ``part`` 0, unless its turn numbers reach ``turns_per_part``: then it goes
    on in further rows, so that no task has to hold an endless one.

    Turns without a ``conv_id`` belong to no conversation and are left out. A null ``turn`` comes first, a
    null role is ``unknown``, a null text is empty, and no text is shortened. Repeated rows count once.
    Different turns with one number all stay, ordered by role and then by the MD5 of their text. Other
    columns are ignored, and an empty table gives no rows.
    """
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.unhex(F.md5(text_or_empty())).alias("digest"),
        text_or_empty().alias("text"),
    )
    prefixes = materialize_as_parquet(
        _prefix_hashes(materialize_as_parquet(turns.drop("text").distinct(), "turns")),
        "turn-prefixes",
    )
    wanted = (
        prefixes.select(*_PART_KEY)
        .distinct()
        .join(_maximal_conversations(prefixes), "conv_id")
    )
    # The join, the window and both aggregates below share this one shuffle of the texts.
    return _render_conversations(
        turns.repartition(*_PART_KEY).join(wanted, _PART_KEY).distinct(),
        template,
        trained_roles,
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """A rolling 128-bit hash of each conversation up to each turn: two sums of hashes of place and content."""
    ordered = OrderedRows.in_blocks(
        turns, ["conv_id"], _TURN_ORDER, F.col("part")
    ).scan(running={"n_turns": F.lit(1)})
    steps = {
        name: F.xxhash64(F.lit(name), "n_turns", "role", "digest").cast("decimal(20)")
        for name in _PREFIX_KEY[1:]
    }
    own = (step.alias(f"own_{name}") for name, step in steps.items())
    return ordered.scan(running=steps).rows.select(*_PART_KEY, *_PREFIX_KEY, *own)


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """One id for each whole conversation that no turn anywhere continues."""
    sums = (F.sum(f"own_{name}").alias(name) for name in _PREFIX_KEY[1:])
    wholes = prefixes.groupBy("conv_id").agg(F.count("*").alias("n_turns"), *sums)
    distinct = wholes.groupBy(*_PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    continued = prefixes.select(
        (F.col("n_turns") - 1).alias("n_turns"),
        *((F.col(name) - F.col(f"own_{name}")).alias(name) for name in _PREFIX_KEY[1:]),
    )
    return distinct.join(continued.distinct(), _PREFIX_KEY, "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, trained_roles: Sequence[str]
) -> DataFrame:
    written = turns.withColumns(
        {"header": template.header(F.col("role")), "body": template.body(F.col("text"))}
    )
    so_far = (
        Window.partitionBy(*_PART_KEY)
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = written.withColumn(
        "end", F.sum(F.length("header") + F.length("body")).over(so_far)
    )
    pieces = F.sort_array(
        F.collect_list(F.struct("end", F.concat("header", "body").alias("piece")))
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return placed.groupBy(*_PART_KEY, "n_turns", "n_copies").agg(
        F.array_join(pieces["piece"], "").alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*trained_roles), span))
        ).alias("loss_spans"),
    )
