"""Split conversations into training windows that fit a token budget.

Windows start and end on turn boundaries. Each includes the system turn and repeats the last few turns of the previous
window as history. Repeated turns are excluded from the loss, so every assistant text is trained on exactly once.

Conversations are first split into sections using prefix sums of per-turn token counts. Each section has a bounded
number of windows, so no single task holds all of a very large conversation. Within a section, window boundaries are
found by binary search on the same sums.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.chat_template import (
    BOS_TOKEN,
    ROLE_MARKERS,
    closing_marker,
    escape,
    opening,
    unescape,
)
from millrace.llm.corpus import materialize_to_scratch, sanitize_text
from millrace.llm.tokenizer import Tokenizer
from millrace.operators.running import Ordering, after, before, with_running_aggregates

_TURN_BLOCK_BITS = 7
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "is_last": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "n_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits: `tokens` in total, with history capped at `history_tokens` tokens and `history_turns` turns.

    Tokens are counted per turn, including markers. A section holds as many tokens as `section_windows` full windows.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2
    section_windows: int = 64

    @property
    def section_tokens(self) -> int:
        return self.tokens * self.section_windows

    @property
    def reach(self) -> int:
        """Maximum distance, in tokens, at which a turn can still be used as history."""
        return min(self.history_tokens, self.tokens)

    def spans(
        self, turn_tokens: list[int], n_history: int, reserved_tokens: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (first turn, first new turn, end) for windows covering all turns after the first `n_history`.

        `reserved_tokens` is deducted from each window's budget. History is dropped as needed to fit the first new turn.
        """
        prefix_sums = [0, *accumulate(turn_tokens)]
        capacity = self.tokens - reserved_tokens
        first_new = n_history
        while first_new < len(turn_tokens):
            min_offset = max(
                prefix_sums[first_new] - self.history_tokens,
                prefix_sums[first_new + 1] - capacity,
            )
            start = bisect_left(
                prefix_sums,
                min_offset,
                max(first_new - self.history_turns, 0),
                first_new,
            )
            end = max(
                bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1,
                first_new + 1,
            )
            yield start, first_new, end
            first_new = end


def _with_token_counts(turns: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_encoder = cache(tokenizer.encoder)
        for texts in batches:
            yield pa.array(
                [len(get_encoder()(text.as_py())) for text in texts], pa.int64()
            )

    return turns.withColumn("tokens", count_tokens(_format_turn()))


def _format_turn() -> Column:
    return concat(
        opening(col("role")), escape(col("text")), closing_marker(col("role"))
    )


def _build_sections(
    turns: DataFrame, block: Column | None, budget: TokenBudget
) -> DataFrame:
    """Collect each section's `turns` in order. Turns near the end of a section are copied to the next as history."""
    indexed_turns = with_running_aggregates(
        turns,
        Ordering(["conv_id"], ["unnumbered", "turn", "role", "text"], block),
        index=before(F.sum, lit(1)),
        offset=before(F.sum, col("tokens")),
        later=after(F.sum, lit(1)),
    ).fillna(0, ["index", "offset", "later"])
    first_section, last_section = (
        expr(f"(offset + {lookahead}) div {budget.section_tokens}")
        for lookahead in (0, budget.reach)
    )
    is_history = (col("section") > first_section).alias("is_history")
    turn = struct(
        "index",
        "later",
        is_history,
        "tokens",
        "role",
        _format_turn().alias("formatted"),
    )
    by_section = indexed_turns.withColumn(
        "section", explode(sequence(first_section, last_section))
    ).groupBy("conv_id", "section")
    return by_section.agg(sort_array(collect_list(turn)).alias("turns"))


def _build_sections_with_first_turn(
    conversations: DataFrame, tokenizer: Tokenizer, budget: TokenBudget
) -> DataFrame:
    """Run `_build_sections` and add each conversation's first turn as the `opens` column.

    A conversation with fewer bytes than a section has tokens fits in one section and needs a single shuffle. Only
    longer conversations need blockwise prefix sums and a join to look up their first turn.
    """
    turns = (
        conversations.select(
            col("conv_id").cast("long"),
            "turn",
            sanitize_text("role"),
            sanitize_text("text"),
        )
        .toDF("conv_id", "turn", "role", "text")
        .withColumn("unnumbered", col("turn").isNull())
    )
    sizes = turns.groupBy(col("conv_id").alias("other")).agg(
        F.sum(octet_length(_format_turn()) + 1).alias("bytes")
    )
    long_conv_ids = materialize_to_scratch(
        sizes.where(col("bytes") + budget.reach >= budget.section_tokens).select(
            "other"
        )
    )
    join_condition = col("conv_id").eqNullSafe(col("other"))
    first_turn = col("turns")[0].alias("opens")
    short_convs, long_convs = (
        _with_token_counts(turns.join(long_conv_ids, join_condition, how), tokenizer)
        for how in ("left_anti", "left_semi")
    )
    sections = _build_sections(
        long_convs, struct("unnumbered", shiftright("turn", _TURN_BLOCK_BITS)), budget
    )
    sections = sections.join(
        sections.where("section = 0").select(col("conv_id").alias("other"), first_turn),
        join_condition,
    )
    return (
        _build_sections(short_convs, None, budget)
        .select("*", first_turn)
        .unionByName(sections.drop("other"))
    )


def _build_window(
    repeated_turns: list[dict], new_turns: list[dict], bos_tokens: int
) -> dict:
    """Build a window row from the turns repeated from earlier windows, followed by the new turns."""
    opener_len, closer_len = map(len, ROLE_MARKERS["assistant"])
    prefix = BOS_TOKEN + "".join(turn["formatted"] for turn in repeated_turns)
    turn_spans = pairwise(
        accumulate((len(turn["formatted"]) for turn in new_turns), initial=len(prefix))
    )
    return {
        "first_turn": new_turns[0]["index"],
        "repeated_turns": len(repeated_turns),
        "is_last": new_turns[-1]["later"] == 0,
        "text": prefix + "".join(turn["formatted"] for turn in new_turns),
        "loss_spans": [
            (start + opener_len, end - closer_len)
            for turn, (start, end) in zip(new_turns, turn_spans)
            if turn["role"] == "assistant"
        ],
        "n_tokens": bos_tokens
        + sum(turn["tokens"] for turn in repeated_turns + new_turns),
    }


def _iter_windows(
    turns: list[dict], first_turn: dict, budget: TokenBudget, bos_tokens: int
) -> Iterator[dict]:
    """Yield a section's windows. The system turn is new in a conversation's first window and repeated in the rest."""
    system_turns, n_leading = (
        ([first_turn], int(turns[0]["index"] == 0))
        if first_turn["role"] == "system"
        else ([], 0)
    )
    new_system_turns, turns = [
        turn for turn in turns[:n_leading] if not turn["is_history"]
    ], turns[n_leading:]
    reserved_tokens = bos_tokens + sum(turn["tokens"] for turn in system_turns)
    spans = budget.spans(
        [turn["tokens"] for turn in turns],
        sum(turn["is_history"] for turn in turns),
        reserved_tokens,
    )
    if new_system_turns:
        *_, end = next(spans, (0, 0, 0))
        yield _build_window([], new_system_turns + turns[:end], bos_tokens)
    for start, first_new, end in spans:
        yield _build_window(
            system_turns + turns[start:first_new], turns[first_new:end], bos_tokens
        )


def format_conversations(
    conversations: DataFrame, tokenizer: Tokenizer, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Convert (`conv_id`, `turn`, `role`, `text`) rows into training windows formatted with `chat_template`.

    Each output row has `conv_id`, `first_turn` (index of the first new turn), `repeated_turns` (number of turns
    repeated before it), `is_last` (true for the conversation's final window), `text`, `n_tokens` and `loss_spans`
    (`start` and `end` of each new assistant text, in code points). Nothing is truncated: an oversized turn gets its
    own window, flagged as `over_budget`.

    A conversation's first turn is its system turn if its role is 'system'. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept as separate turns. A null role or text is treated as empty,
    rows with a null `conv_id` form one conversation, and other columns are ignored.
    """
    bos_tokens = len(tokenizer.encoder()(BOS_TOKEN))

    def build_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = [
                {"conv_id": section["conv_id"], **window}
                for section in batch.to_pylist()
                for window in _iter_windows(
                    section["turns"], section["opens"], budget, bos_tokens
                )
            ]
            yield pa.RecordBatch.from_pylist(windows, _WINDOW_SCHEMA)

    sections = _build_sections_with_first_turn(conversations, tokenizer, budget)
    windows = sections.mapInArrow(
        build_window_batches, from_arrow_schema(_WINDOW_SCHEMA)
    )
    return windows.withColumn("over_budget", col("n_tokens") > budget.tokens)


def extract_target_texts() -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    return transform(
        "loss_spans",
        lambda span: unescape(
            col("text").substr(span.start + 1, span.end - span.start)
        ),
    )
