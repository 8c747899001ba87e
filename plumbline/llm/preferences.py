"""Format preference pairs as a shared prompt and two completions with loss masks, using only SQL functions.

The longest common prefix of a pair's chosen and rejected turns is rendered once, as the prompt. The remaining turns of
each side form its completion, whose loss mask covers the assistant's messages and their closing delimiters.

Turns are grouped into parts by fixed ranges of turn numbers, so even a conversation with millions of turns is
distributed across many tasks and rows. A typical pair produces one row, and its texts are shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted
from plumbline.llm.expressions import let, literal, prefix_scan, text_or_empty
from plumbline.operators.joins import adaptive_join

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``opening``, its role, ``separator``, its text and ``closing``. The default is ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: str) -> str:
        """Build the SQL expression that renders an array of turns as one string."""
        return f"array_join({self._each(turns)}, '')"

    def mask(self, turns: str) -> str:
        """Build SQL for the loss mask: the ``start`` and ``end`` offsets of the rendered spans to train on."""
        span = f"struct(ends[i] - length(one.text) - {len(self.closing)} AS start, ends[i] AS end)"
        spans = f"transform({turns}, (one, i) -> if(one.role = {literal(self.trained_role)}, {span}, NULL))"
        end_offsets = prefix_scan(
            f"transform({self._each(turns)}, rendered -> length(rendered))"
        )
        return let(f"filter({spans}, span -> span IS NOT NULL)", ends=end_offsets)

    def _each(self, turns: str) -> str:
        opening, separator, closing = map(
            literal, (self.opening, self.separator, self.closing)
        )
        return f"transform({turns}, one -> concat({opening}, one.role, {separator}, one.text, {closing}))"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    id_col: str = "conv_id",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Build preference pairs from two DataFrames with a pair id, zero-based ``turn``, ``role`` and ``text``.

    The result has the id, ``part``, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask`` and
    ``rejected_mask``. Mask offsets are zero-based code point positions, and ``end`` is exclusive. Turns numbered
    ``part_turns`` or higher go into additional rows; concatenate each text column in ``part`` order for the full pair.

    Turns match on role and text. Identical sides have empty completions, and a pair with only one side has an empty
    prompt. Exact duplicate rows are deduplicated. Turns with the same number are sorted by role and text, and null
    turn numbers sort first. Null roles default to the template's ``missing_role``, null text is treated as empty, and
    text is never truncated. Rows with a null id are dropped. Other columns are ignored, and empty inputs yield no rows.
    """

    def normalize_turns(df: DataFrame, is_chosen: bool) -> DataFrame:
        role = f"coalesce(string(role), {literal(template.missing_role)})"
        return df.filter(f"{quoted(id_col)} IS NOT NULL").selectExpr(
            f"{quoted(id_col)} AS id",
            f"greatest(turn, 0) div {part_turns} AS part",
            f"{is_chosen} AS is_chosen",
            f"struct(bigint(turn) AS turn, {role} AS role, {text_or_empty('text')} AS text) AS said",
        )

    turns_df = normalize_turns(chosen, True).union(normalize_turns(rejected, False))
    multipart_df = adaptive_join(
        turns_df, turns_df.filter("part > 0").select("id").distinct(), ["id"], "semi"
    )
    divergent_df = _compare_parts(multipart_df).filter(
        "common < greatest(size(chosen), size(rejected))"
    )
    parts_df = adaptive_join(
        _compare_parts(turns_df),
        divergent_df.groupBy("id").agg(F.min("part").alias("fork")),
        ["id"],
        "left",
    )
    split_df = parts_df.withColumn(
        "common", F.expr("if(part > fork, 0, common)")
    ).selectExpr(
        "id",
        "part",
        "slice(chosen, 1, common) AS shared",
        *(f"slice({side}, common + 1, size({side})) AS {side}_turns" for side in SIDES),
    )
    return split_df.selectExpr(
        f"id AS {quoted(id_col)}",
        "part",
        "size(shared) AS prompt_turns",
        f"{template.render('shared')} AS prompt",
        *(f"{template.render(f'{side}_turns')} AS {side}" for side in SIDES),
        *(f"{template.mask(f'{side}_turns')} AS {side}_mask" for side in SIDES),
    )


def _compare_parts(turns_df: DataFrame) -> DataFrame:
    """Collect both sides of each part into sorted arrays, and add their common prefix length as ``common``."""
    grouped_df = turns_df.groupBy("id", "part").agg(
        F.expr("sort_array(collect_set(said) FILTER (WHERE is_chosen))").alias(
            "chosen"
        ),
        F.expr("sort_array(collect_set(said) FILTER (WHERE NOT is_chosen))").alias(
            "rejected"
        ),
    )
    matches = (
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    return grouped_df.withColumn(
        "common",
        F.expr(f"int(array_position(concat({matches}, array(false)), false)) - 1"),
    )
