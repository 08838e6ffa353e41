"""Format conversations as training texts that fit a token budget; DataFrame functions only.

Prefix sums of the turns' tokens place each turn in a window, so that a conversation of any length
is split without being gathered. One that fits the budget stays whole. Otherwise, each window opens
with the conversation's system turn and the last turns before it, at least one, as context that
carries no loss: every answer is learned exactly once, and after the turn that it answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Strings that a chat template or tokenizer could take for its own marks. Escaping puts one more
# backslash after their first character, unescaping takes one away.
_MARKS = r"(\||/?s>|/?INST\])"
_BLOCK_TURNS = 1000


def escaped(text: Column) -> Column:
    """``text`` without control strings; :func:`unescaped` gives it back exactly."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARKS, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARKS, r"$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """About as many tokens as a common vocabulary needs, from the text's letters and signs."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]{1,5}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"))


def _within(turns: Column, budget: int) -> Column:
    """A window's ``turns`` as one list or, beyond ``budget``, two: the last turn goes to the second.

    There it follows the system turn and the turn before it, both as context.
    """
    system = F.filter(turns, lambda t: t["opens"])
    rest = F.filter(turns, lambda t: ~t["opens"])
    n = F.size(rest)
    tokens = F.aggregate(rest, F.lit(0).cast("long"), lambda total, t: total + t["tokens"])
    context = F.transform(
        F.concat(system, F.slice(rest, -2, 1)), lambda t: t.withField("context", F.lit(True))
    )
    split = F.array(
        F.concat(system, F.slice(rest, F.lit(1), n - 1)), F.concat(context, F.slice(rest, -1, 1))
    )
    return F.when((n > 1) & (tokens > budget), split).otherwise(F.array(turns))


def format_conversations(
    conversations: DataFrame, budget: int = 4096, history: int = 512
) -> DataFrame:
    """One row per window: ``conv_id, window, text, n_context, loss``.

    ``text`` holds whole turns, the first ``n_context`` of them repeated from before. ``loss``
    lists the answers to learn as ``start`` (from 1) and ``length`` in characters of ``text``.
    Windows stay within ``budget`` tokens besides the system turn, unless one turn alone takes more
    than half of it. Rows with equal turn numbers are ordered by role and text. A null role or text
    counts as empty, line breaks in roles as spaces, null ids as one conversation; rows without a
    turn number come first.
    """
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "[\r\n]", " ")
    body = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    order = ["turn", "role", "text"]
    turns = conversations.select(
        "conv_id",
        *order,
        F.coalesce(F.floor(F.col("turn") / _BLOCK_TURNS), F.lit(-1)).alias("block"),
        F.concat(head, body, F.lit(TURN_END)).alias("piece"),
        F.when(F.col("role") == "assistant", F.length(head)).alias("answer_at"),
        F.length(body).alias("answer_length"),
        (estimated_tokens(body) + 5).cast("long").alias("tokens"),
    ).withColumn("chars", F.length("piece").cast("long"))

    # Sums over blocks of turns first, so that no task needs all turns of a long conversation.
    whole = Window.partitionBy("id")
    earlier = whole.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        turns.groupBy(F.col("conv_id").alias("id"), F.col("block").alias("b"))
        .agg(F.sum("tokens").alias("t"), F.sum("chars").alias("c"))
        .select(
            "id",
            "b",
            F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("tokens_before"),
            F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("chars_before"),
            F.sum("t").over(whole).alias("total"),
        )
    )
    in_block = Window.partitionBy("id", "b").orderBy(*order)
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("block") == F.col("b"))
    placed = turns.join(blocks, same).select(
        "conv_id",
        "role",
        "piece",
        "answer_at",
        "answer_length",
        "total",
        "tokens",
        (F.col("tokens_before") + F.coalesce(F.sum("tokens").over(before), F.lit(0))).alias("at"),
        (F.col("chars_before") + F.coalesce(F.sum("chars").over(before), F.lit(0))).alias("place"),
    )

    # A stride beyond its end keeps a conversation that fits in one window.
    fits = F.col("total") <= budget
    stride = F.when(fits, budget + history + 1).otherwise((budget - history) // 2)
    own = F.floor(F.col("at") / stride)
    following = F.floor((F.col("at") + F.col("tokens")) / stride)  # the next turn's own window
    opens = (F.col("place") == 0) & (F.col("role") == "system")
    near_next = F.col("at") >= (own + 1) * stride - history
    windows = (
        F.when(opens, F.sequence(F.lit(0).cast("long"), F.floor(F.col("total") / stride)))
        .when(following > own, F.array(own, following))
        .when(near_next, F.array(own, own + 1))
        .otherwise(F.array(own))
    )
    spread = placed.withColumn("own", own).withColumn("window", F.explode(windows))
    turn = F.struct("place", "piece", (F.col("own") < F.col("window")).alias("context"), "answer_at",
                    "answer_length", "tokens", opens.alias("opens"))
    grouped = (
        spread.groupBy("conv_id", "window")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", "window", F.posexplode(_within(F.col("turns"), budget)))
        .select(
            "conv_id",
            (F.col("window") * 2 + F.col("pos")).alias("window"),
            F.col("col").alias("turns"),
        )
        .where(F.exists("turns", lambda t: ~t["context"]))
    )
    # Turns but a repeated system turn stand in the text as they stood next to each other.
    system = F.get(F.filter("turns", lambda t: t["opens"] & t["context"]), F.lit(0))["piece"]
    first = F.get(F.filter("turns", lambda t: ~(t["opens"] & t["context"])), F.lit(0))["place"]
    shift = F.coalesce(F.length(system), F.lit(0)) - first + 1
    answers = F.filter("turns", lambda t: ~t["context"] & t["answer_at"].isNotNull())
    return grouped.select(
        "conv_id",
        "window",
        F.array_join(F.col("turns.piece"), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["context"])).alias("n_context"),
        F.transform(
            answers,
            lambda t: F.struct(
                (t["place"] + t["answer_at"] + shift).cast("int").alias("start"),
                t["answer_length"].alias("length"),
            ),
        ).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``, the ``role`` and ``text`` of each new turn, and ``answers``.

    Both come from the formatted text alone: ``answers`` are the texts under the loss mask.
    """
    pieces = F.split("text", r"<\|im_start\|>")
    new = F.slice(pieces, F.col("n_context") + 2, F.size(pieces))

    def parsed(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        start = F.length(role) + 2
        body = F.substring(piece, start, F.length(piece) - start + 1 - len(TURN_END))
        return F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"))

    answers = F.transform(
        "loss", lambda x: unescaped(F.substring(F.col("text"), x["start"], x["length"]))
    )
    return windows.withColumns({"turns": F.transform(new, parsed), "answers": answers})
