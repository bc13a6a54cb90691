r"""Formatting conversations as training windows that fit a token budget, in built-in SQL.

A turn is written as ``<|im_start|>role\ntext<|im_end|>\n``. In a text, a backslash is put after
each ``<`` that only backslashes part from a ``|``. No text can then forge a marker, and taking one
backslash out again restores it. Roles are URL-encoded.

Prefix sums of the turns' tokens cut a conversation between turns. Each window starts with the
system turn, repeats a little of what came before, and adds as many new turns as fit. The loss mask
covers the text of the new assistant turns only, so each answer is learned from exactly once.

A long conversation is shared by tasks in *segments*. Its token counts alone first show where its
windows start, and segments begin only there, so the windows are those of the whole conversation.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from upliftspark.functions.sql import (
    aggregate,
    array,
    literal,
    project,
    struct,
    with_columns,
)
from upliftspark.llm.expressions import between, to_utf32, let, prefix_sums
from upliftspark.llm.frames import salted_join, with_group_aggregates
from upliftspark.operators.ordering import with_rank
from upliftspark.sources.tables import stored

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"

# Why a turn is in a segment, in the order in which such turns are written.
PINNED, HISTORY, NEW = range(3)

# Two markers, the role and two line breaks.
TURN_OVERHEAD_TOKENS = 5

# Without a tokenizer, a token is taken to be up to four letters or digits, or one other mark.
ESTIMATED_TOKENS = f"regexp_count(text, {literal(r'[\p{L}\p{N}]{1,4}|\S')})"

_BLOCK_KEYS = ["conversation", "stretch"]


@dataclass(frozen=True)
class ChatBudget:
    """A window has ``tokens``, of which earlier turns take up to the two history limits.

    A task formats about ``segment_turns`` of a conversation together, however they are numbered,
    or as many as one window can hold if that is more. This does not change the windows.
    """

    tokens: int = 1_024
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 1_024

    def __post_init__(self) -> None:
        if self.tokens < 1 or not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(f"Out of range: {self}")

    @property
    def window_turns(self) -> int:
        """No window has more new turns than this."""
        return max(self.tokens // TURN_OVERHEAD_TOKENS, 1)

    @property
    def stretch_turns(self) -> int:
        """The length of a *stretch* of turns. The first window to start in it starts a segment."""
        return max(self.segment_turns, self.window_turns)


def format_conversations(
    turns: DataFrame, budget: ChatBudget = ChatBudget(), tokens: str = ESTIMATED_TOKENS
) -> DataFrame:
    """From ``conv_id``, ``turn``, ``role`` and ``text``, one row per window.

    ``tokens`` is the column or expression that counts a text's tokens. ``first_turn`` is the
    position of a window's first new turn in its ``conv_id``, from 0. A window has its ``text`` and
    ``n_tokens``, the number ``n_repeated_turns`` of leading turns that an earlier window had, and
    ``loss_spans`` in code points. A turn too long for the budget stays whole, in a window that is
    ``over_budget``.

    The system turn is the first turn, if it has that role. A null text or role is empty. Turns
    without a number come last, equal numbers are ordered by role and text, and repeated rows are
    turns of their own. Rows without a ``conv_id`` form one conversation. An empty table gives no
    windows, and other columns are ignored, whatever their names.
    """
    segments = aggregate(
        assign_segments(turns, budget, tokens),
        "conversation.conv_id AS conv_id",
        "segment",
        first_position=f"min(position) FILTER (WHERE purpose = {NEW})",
        turns="array_sort(collect_list(struct(purpose, entry.*)))",
    )
    return project(segments, "conv_id", f"inline({_windows_sql(budget)})")


def assign_segments(
    turns: DataFrame, budget: ChatBudget = ChatBudget(), tokens: str = ESTIMATED_TOKENS
) -> DataFrame:
    """Each turn in its ``segment`` with the ``purpose`` new, and copies for later segments."""
    entry = struct(
        unnumbered="turn IS NULL",
        number="BIGINT(turn)",
        role="nvl(STRING(role), '')",
        text="nvl(STRING(text), '')",
        tokens=f"INT(greatest({tokens}, 0)) + {TURN_OVERHEAD_TOKENS}",
    )
    rows = project(turns, conversation="struct(conv_id)", entry=entry)
    size = budget.stretch_turns
    whole = {"position": "0L", "segment": "0L", "purpose": str(NEW)}
    long = aggregate(rows, "conversation", group_size="count(*)").filter(
        f"group_size > {size}"
    )
    long = stored(long, "lengths")
    (longest,) = aggregate(long, longest="max(group_size)").first()
    if longest is None:
        return project(rows, "conversation", "entry", **whole)

    rows = salted_join(rows, long, "conversation", "left")
    placed = _with_positions(rows.filter("group_size IS NOT NULL").drop("group_size"))
    placed = with_columns(placed, is_pinned=f"position = 0 AND entry.role = '{SYSTEM}'")
    borders = _compute_segment_boundaries(placed, budget, math.ceil(longest / size))
    placed = with_columns(placed, stretch=f"position DIV {size}").join(
        borders, _BLOCK_KEYS
    )

    def segment_of(position: str) -> str:
        return (
            f"stretch + IF({position} < start, -1, IF({position} >= next_start, 1, 0))"
        )

    home = segment_of("position")
    as_history = segment_of(f"position + {budget.history_turns}")
    last = f"least((group_size - 1) DIV {size}, IF(is_pinned, NULL, {as_history}))"
    placed = with_columns(placed, segment=f"explode(sequence({home}, {last}))")
    purpose = f"IF(segment = {home}, {NEW}, IF(is_pinned, {PINNED}, {HISTORY}))"
    return project(
        placed, "conversation", "entry", "position", "segment", purpose=purpose
    ).union(
        project(rows.filter("group_size IS NULL"), "conversation", "entry", **whole)
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows. Adds the ``new_turns`` and the unescaped text under the mask."""
    written = literal(f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}")
    turn = struct(
        role="url_decode(substring_index(body, '\\n', 1))",
        text=_unescape_special_tokens("substring(body, instr(body, '\\n') + 1)"),
    )
    bodies = f"filter(regexp_extract_all(text, {written}), (body, i) -> i >= n_repeated_turns)"
    target = _unescape_special_tokens(between("points", "span.start", "span.end"))
    return with_columns(
        windows,
        new_turns=f"transform({bodies}, body -> {turn})",
        loss_text=let(
            f"array_join(transform(loss_spans, span -> {target}), '')",
            points=to_utf32("text"),
        ),
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its windows say when read back.

    They prove that formatting lost and doubled nothing. Unlike formatting, a digest needs all of
    one conversation in one row.
    """
    parts = project(
        parse_windows(windows),
        "conv_id",
        n_turns="size(new_turns)",
        chars="length(text)",
        part=struct(
            first_turn="first_turn",
            turns="array_join(transform(new_turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')",
            loss="loss_text",
        ),
    )
    whole = aggregate(
        parts,
        "conv_id",
        n_turns="sum(n_turns)",
        loss_chars="sum(length(part.loss))",
        formatted_chars="sum(chars)",
        parts="array_sort(collect_list(part))",
    )
    return whole.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.turns, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def _escape_special_tokens(text: str) -> str:
    return f"regexp_replace({text}, {literal(r'<(\\*+\|)')}, {literal(r'<\\$1')})"


def _unescape_special_tokens(text: str) -> str:
    return f"regexp_replace({text}, {literal(r'<\\(\\*+\|)')}, {literal('<$1')})"


def _compute_segment_boundaries(
    placed: DataFrame, budget: ChatBudget, stretches: int
) -> DataFrame:
    """Per stretch: the position at which its first window starts, and that of the next stretch.

    That depends on all windows before it. So each stretch works out its ``exits``: for every turn
    at which its own first window could start, where that of the next stretch then does. Joins at
    doubling distances chain these back to the first turn. No text takes part.
    """
    size = budget.stretch_turns
    first = f"greatest(position - {budget.window_turns}, 0) DIV {size}"
    needed_until = f"IF(is_pinned, group_size, position + {budget.history_turns})"
    last = f"least({needed_until}, group_size - 1) DIV {size}"
    surroundings = aggregate(
        with_columns(placed, stretch=f"explode(sequence({first}, {last}))"),
        *_BLOCK_KEYS,
        pinned="INT(any(is_pinned))",
        before=f"INT(count_if(position < stretch * {size}))",
        tokens="array_sort(collect_list(struct(position, entry.tokens))).tokens",
    )
    routes = stored(
        project(surroundings, *_BLOCK_KEYS, exits=_block_exits_sql(budget)), "exits"
    )
    for step in range((stretches - 1).bit_length()):
        earlier = project(
            routes, "conversation", stretch=f"stretch + {1 << step}", entries="exits"
        )
        chained = "nvl(transform(entries, k -> get(exits, k)), exits)"
        routes = project(
            routes.join(earlier, _BLOCK_KEYS, "left"), *_BLOCK_KEYS, exits=chained
        )
        routes = stored(routes, "exits")
    ends = project(
        routes, *_BLOCK_KEYS, next_start=f"(stretch + 1) * {size} + exits[0]"
    )
    starts = project(ends, "conversation", start="next_start", stretch="stretch + 1")
    return ends.join(starts, _BLOCK_KEYS, "left")


def _block_exits_sql(budget: ChatBudget) -> str:
    """From the ``tokens`` of a stretch and its surroundings, of which ``before`` precede it.

    A binary search finds where a window that starts at each turn stops. Following those stops at
    doubling distances leads out of the stretch.
    """
    size = budget.stretch_turns
    most = budget.window_turns
    steps = array(str(1 << bit) for bit in reversed(range(most.bit_length())))
    has_room = f"stop + step <= size(tokens) AND {_window_tokens_sql('history', 'stop + step')} <= budget"
    stop = let(
        f"aggregate({steps}, i + 1, (stop, step) -> stop + IF({has_room}, step, 0))",
        history=_history_start_sql(budget),
    )
    own_turns = f"sequence(before, least(before + {size}, size(tokens)) - 1)"
    leaving = f"""aggregate(
        sequence(1, {size.bit_length()}),
        transform({own_turns}, i -> {stop} - before),
        (stops, doubling) -> transform(stops, k -> nvl(get(stops, k), k)))"""
    return let(
        f"transform(slice({leaving}, 1, {most}), k -> k - {size})",
        budget=str(budget.tokens),
        sums=prefix_sums("tokens"),
    )


def _window_tokens_sql(start: str, end: str) -> str:
    """The tokens of a window with the pinned turn and those from ``start`` up to ``end``."""
    return f"sums[pinned] + sums[{end}] - sums[{start}]"


def _history_start_sql(budget: ChatBudget) -> str:
    """The first turn after the pinned one in a window whose first new turn is ``i``."""
    earliest = f"least(greatest(i - {budget.history_turns}, pinned), i)"
    fits = f"sums[i] - sums[j] <= {budget.history_tokens} AND {_window_tokens_sql('j', 'i + 1')} <= budget"
    return f"greatest(filter(sequence({earliest}, i), j -> j = i OR {fits})[0], pinned)"


def _with_positions(rows: DataFrame) -> DataFrame:
    """Add each turn's ``position``, from 0, among the ``group_size`` turns of its conversation.

    All turns are ranked in ranges of equal size, which cut through conversations and equal rows.
    """
    rows = stored(
        with_columns(rows, tie="monotonically_increasing_id()"), "long_conversations"
    )
    ranked = with_rank(rows, ["conversation", "entry", "tie"]).drop("tie", "group_size")
    ranked = with_group_aggregates(ranked, "conversation", first_rank="min(rank)")
    return with_columns(ranked, position="rank - first_rank")


def _windows_sql(budget: ChatBudget) -> str:
    """The windows of the sorted ``turns`` of a segment.

    A window holds the ``pinned`` system turn, then the turns from ``history`` on. Those from
    ``fresh`` on are new.
    """
    opened = struct(history=_history_start_sql(budget), fresh="i")
    has_room = f"size(cuts) > 0 AND {_window_tokens_sql('element_at(cuts, -1).history', 'i + 1')} <= budget"
    cuts = f"""aggregate(
        filter(sequence(0, size(turns) - 1), i -> turns[i].purpose = {NEW}),
        CAST(array() AS array<struct<history: int, fresh: int>>),
        (cuts, i) -> IF({has_room}, cuts, concat(cuts, array({opened}))))"""

    targets = f"""filter(
        sequence(0, size(shown) - 1),
        k -> shown[k] >= cut.fresh AND turns[shown[k]].role = '{ASSISTANT}')"""
    loss_span = struct(
        start="offsets[k] + length(headers[shown[k]])",
        end=f"offsets[k + 1] - {len(TURN_END)}",
    )
    window = let(
        struct(
            first_turn="first_position + cut.fresh - cuts[0].fresh",
            text="array_join(transform(shown, i -> written[i]), '')",
            n_tokens=_window_tokens_sql("cut.history", "stop"),
            n_repeated_turns="size(filter(shown, i -> i < cut.fresh))",
            loss_spans=f"transform({targets}, k -> {loss_span})",
            over_budget=f"{_window_tokens_sql('cut.history', 'stop')} > budget",
        ),
        stop="nvl(get(cuts, n + 1).fresh, size(turns))",
        shown="""concat(
            array_repeat(0, pinned), slice(sequence(cut.history, stop), 1, stop - cut.history))""",
        offsets=prefix_sums("transform(shown, i -> length(written[i]))"),
    )
    return let(
        f"transform(cuts, (cut, n) -> {window})",
        budget=str(budget.tokens),
        pinned=f"INT(turns[0].role = '{SYSTEM}' AND (segment = 0 OR turns[0].purpose = {PINNED}))",
        sums=prefix_sums("turns.tokens"),
        cuts=cuts,
        headers=f"transform(turns, t -> concat('{TURN_START}', url_encode(t.role), '\\n'))",
        written=f"""transform(
            turns, (t, i) -> concat(headers[i], {_escape_special_tokens("t.text")}, {literal(TURN_END)}))""",
    )
